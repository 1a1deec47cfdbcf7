WITH c AS (
  SELECT customer_id, first_name, last_name, email, CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END AS signup_date, city,
         CASE translate(country, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') WHEN 'arg.' THEN 'argentina' WHEN 'brazil' THEN 'brasil'
              WHEN 'ee.uu.' THEN 'estados unidos' WHEN 'usa' THEN 'estados unidos'
              WHEN 'méxico' THEN 'mexico' ELSE translate(country, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS country,
         segment, acquisition_channel
  FROM customers
)
, anyo AS (
  SELECT customer_id, count(DISTINCT order_id) AS n FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT c.customer_id, c.signup_date, c.country, c.acquisition_channel, coalesce(anyo.n, 0) AS orders_any_status
FROM c LEFT JOIN anyo ON c.customer_id = anyo.customer_id
WHERE NOT EXISTS (SELECT 1 FROM shop_orders s WHERE s.customer_id = c.customer_id AND s.status = 'Completado')
