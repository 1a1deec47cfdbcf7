WITH o AS (
  SELECT DISTINCT order_id, customer_id, order_date, status, payment_method, shipping_cost, campaign_id,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d
  FROM shop_orders
)
SELECT DISTINCT order_id, customer_id, d AS order_date FROM o
WHERE status = 'Completado' AND NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
