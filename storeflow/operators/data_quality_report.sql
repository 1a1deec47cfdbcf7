SELECT 'missing_cost' AS check_name, 'products' AS table_name, count(*) FILTER (WHERE unit_cost IS NULL) AS n_rows FROM products
UNION ALL
SELECT 'missing_budget', 'marketing_campaigns', count(*) FILTER (WHERE budget_usd IS NULL) FROM marketing_campaigns
UNION ALL
SELECT 'invalid_rating', 'reviews', count(*) FILTER (WHERE rating < 1 OR rating > 5) FROM reviews
UNION ALL
SELECT 'shared_email', 'customers', coalesce(sum(n), 0) FROM (SELECT email, count(*) AS n FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2)
UNION ALL
SELECT 'country_alias', 'customers', count(*) FILTER (WHERE translate(country, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') IN ('arg.', 'brazil', 'ee.uu.', 'usa', 'méxico')) FROM customers
UNION ALL
SELECT 'bad_date', 'customers', coalesce(sum(CASE WHEN signup_date IS NOT NULL AND (CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END) IS NULL THEN 1 ELSE 0 END), 0) FROM (SELECT DISTINCT * FROM customers)
UNION ALL
SELECT 'bad_date', 'marketing_campaigns', coalesce(sum(CASE WHEN start_date IS NOT NULL AND (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN end_date IS NOT NULL AND (CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END) IS NULL THEN 1 ELSE 0 END), 0) FROM (SELECT DISTINCT * FROM marketing_campaigns)
UNION ALL
SELECT 'bad_date', 'shop_orders', coalesce(sum(CASE WHEN order_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END) IS NULL THEN 1 ELSE 0 END), 0) FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'bad_date', 'reviews', coalesce(sum(CASE WHEN review_date IS NOT NULL AND (CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(review_date, '%Y-%m-%d') AS DATE) END) IS NULL THEN 1 ELSE 0 END), 0) FROM (SELECT DISTINCT * FROM reviews)
