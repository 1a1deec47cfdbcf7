SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS rows_in,
       (SELECT count(DISTINCT order_id) FROM shop_orders) AS rows_out,
       (SELECT count(*) FROM (SELECT order_id FROM shop_orders GROUP BY order_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(DISTINCT order_item_id) FROM order_items),
       (SELECT count(*) FROM (SELECT order_item_id FROM order_items GROUP BY order_item_id HAVING count(*) > 1))
