SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS rows_written, (SELECT coalesce(sum(CASE WHEN signup_date IS NOT NULL AND (CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END) IS NULL THEN 1 ELSE 0 END), 0) FROM (SELECT DISTINCT * FROM customers)) AS bad_dates
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS rows_written, (SELECT coalesce(sum(0), 0) FROM (SELECT DISTINCT * FROM products)) AS bad_dates
UNION ALL
SELECT 'marketing_campaigns' AS table_name, (SELECT count(*) FROM marketing_campaigns) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM marketing_campaigns)) AS rows_written, (SELECT coalesce(sum(CASE WHEN start_date IS NOT NULL AND (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN end_date IS NOT NULL AND (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END) IS NULL THEN 1 ELSE 0 END), 0) FROM (SELECT DISTINCT * FROM marketing_campaigns)) AS bad_dates
UNION ALL
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS rows_written, (SELECT coalesce(sum(CASE WHEN order_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END) IS NULL THEN 1 ELSE 0 END), 0) FROM (SELECT DISTINCT * FROM shop_orders)) AS bad_dates
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS rows_written, (SELECT coalesce(sum(0), 0) FROM (SELECT DISTINCT * FROM order_items)) AS bad_dates
UNION ALL
SELECT 'reviews' AS table_name, (SELECT count(*) FROM reviews) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS rows_written, (SELECT coalesce(sum(CASE WHEN review_date IS NOT NULL AND (CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(review_date, '%Y-%m-%d') AS DATE) END) IS NULL THEN 1 ELSE 0 END), 0) FROM (SELECT DISTINCT * FROM reviews)) AS bad_dates
UNION ALL
SELECT 'etl_control' AS table_name, (SELECT count(*) FROM etl_control) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM etl_control)) AS rows_written, (SELECT coalesce(sum(0), 0) FROM (SELECT DISTINCT * FROM etl_control)) AS bad_dates
