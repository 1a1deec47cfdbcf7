SELECT count(DISTINCT order_id) AS completed_orders FROM shop_orders WHERE status = 'Completado'
