SELECT 'customers' AS table_name, CAST(customer_id AS BIGINT) AS key_value, count(*) AS n_rows FROM customers GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS key_value, count(*) AS n_rows FROM products GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'marketing_campaigns' AS table_name, CAST(campaign_id AS BIGINT) AS key_value, count(*) AS n_rows FROM marketing_campaigns GROUP BY campaign_id HAVING campaign_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS key_value, count(*) AS n_rows FROM shop_orders GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS key_value, count(*) AS n_rows FROM order_items GROUP BY order_item_id HAVING order_item_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'reviews' AS table_name, CAST(review_id AS BIGINT) AS key_value, count(*) AS n_rows FROM reviews GROUP BY review_id HAVING review_id IS NULL OR count(*) > 1
