WITH o AS (
  SELECT DISTINCT order_id, customer_id, order_date, status, payment_method, shipping_cost, campaign_id,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d
  FROM shop_orders
),
li AS (
  SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price, discount_pct,
         quantity * unit_price * (1 - discount_pct / 100.0) AS net
  FROM order_items
),
orv AS (SELECT order_id, sum(net) AS revenue FROM li GROUP BY order_id)
, co AS (SELECT DISTINCT order_id, customer_id, d FROM o WHERE status = 'Completado' AND customer_id IS NOT NULL),
summ AS (
  SELECT customer_id, count(*) AS orders, coalesce(sum(revenue), 0.0) AS revenue,
         min(d) AS first_order_date, max(d) AS last_order_date,
         coalesce(sum(revenue), 0.0) / count(*) AS aov
  FROM co LEFT JOIN orv ON co.order_id = orv.order_id GROUP BY customer_id
)
,
c AS (
  SELECT customer_id, first_name, last_name, email, CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END AS signup_date, city,
         CASE translate(country, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') WHEN 'arg.' THEN 'argentina' WHEN 'brazil' THEN 'brasil'
              WHEN 'ee.uu.' THEN 'estados unidos' WHEN 'usa' THEN 'estados unidos'
              WHEN 'méxico' THEN 'mexico' ELSE translate(country, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS country,
         segment, acquisition_channel
  FROM customers
),
cr AS (
  SELECT c.*, CAST(row_number() OVER (
           PARTITION BY email, CASE WHEN email IS NULL THEN customer_id END
           ORDER BY signup_date ASC NULLS FIRST, customer_id) AS INTEGER) AS email_rank
  FROM c
), rvw AS (
  SELECT customer_id, count(*) AS reviews, avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS avg_rating
  FROM reviews WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT cr.customer_id, cr.country, cr.acquisition_channel, cr.signup_date, cr.email_rank,
       coalesce(summ.orders, 0) AS completed_orders, coalesce(summ.revenue, 0.0) AS revenue,
       summ.last_order_date, coalesce(rvw.reviews, 0) AS reviews, rvw.avg_rating
FROM cr LEFT JOIN summ ON cr.customer_id = summ.customer_id LEFT JOIN rvw ON cr.customer_id = rvw.customer_id
