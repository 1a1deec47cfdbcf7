WITH o AS (
  SELECT DISTINCT order_id, customer_id, order_date, status, payment_method, shipping_cost, campaign_id,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d
  FROM shop_orders
)
, co AS (
  SELECT DISTINCT order_id, customer_id, d FROM o
  WHERE status = 'Completado' AND customer_id IS NOT NULL AND d IS NOT NULL
)
,
c AS (
  SELECT customer_id, first_name, last_name, email, CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END AS signup_date, city,
         CASE translate(country, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') WHEN 'arg.' THEN 'argentina' WHEN 'brazil' THEN 'brasil'
              WHEN 'ee.uu.' THEN 'estados unidos' WHEN 'usa' THEN 'estados unidos'
              WHEN 'méxico' THEN 'mexico' ELSE translate(country, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS country,
         segment, acquisition_channel
  FROM customers
), f AS (SELECT customer_id, min(d) AS first_order FROM co GROUP BY customer_id),
j AS (SELECT c.acquisition_channel, datediff('day', c.signup_date, f.first_order) AS days
      FROM c JOIN f ON c.customer_id = f.customer_id WHERE c.signup_date IS NOT NULL)
SELECT acquisition_channel, count(*) AS customers, avg(days) AS avg_days,
       quantile_cont(days, 0.5) AS median_days, count(*) FILTER (WHERE days < 0) AS before_signup
FROM j GROUP BY acquisition_channel
