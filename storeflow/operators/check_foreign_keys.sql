SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, count(*) AS n_orphans FROM (SELECT DISTINCT * FROM shop_orders) ch WHERE ch.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers pa WHERE pa.customer_id = ch.customer_id)
UNION ALL
SELECT 'shop_orders' AS table_name, 'campaign_id' AS column_name, count(*) AS n_orphans FROM (SELECT DISTINCT * FROM shop_orders) ch WHERE ch.campaign_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM marketing_campaigns pa WHERE pa.campaign_id = ch.campaign_id)
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) AS n_orphans FROM (SELECT DISTINCT * FROM order_items) ch WHERE ch.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders pa WHERE pa.order_id = ch.order_id)
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) AS n_orphans FROM (SELECT DISTINCT * FROM order_items) ch WHERE ch.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products pa WHERE pa.product_id = ch.product_id)
UNION ALL
SELECT 'reviews' AS table_name, 'product_id' AS column_name, count(*) AS n_orphans FROM (SELECT DISTINCT * FROM reviews) ch WHERE ch.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products pa WHERE pa.product_id = ch.product_id)
UNION ALL
SELECT 'reviews' AS table_name, 'customer_id' AS column_name, count(*) AS n_orphans FROM (SELECT DISTINCT * FROM reviews) ch WHERE ch.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers pa WHERE pa.customer_id = ch.customer_id)
