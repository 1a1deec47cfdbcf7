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
orv AS (SELECT order_id, sum(net) AS revenue FROM li GROUP BY order_id),
c AS (
  SELECT customer_id, first_name, last_name, email, CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END AS signup_date, city,
         CASE translate(country, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') WHEN 'arg.' THEN 'argentina' WHEN 'brazil' THEN 'brasil'
              WHEN 'ee.uu.' THEN 'estados unidos' WHEN 'usa' THEN 'estados unidos'
              WHEN 'méxico' THEN 'mexico' ELSE translate(country, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS country,
         segment, acquisition_channel
  FROM customers
)
, g AS (
  SELECT c.country, count(*) AS orders, sum(o.shipping_cost) AS shipping, coalesce(sum(orv.revenue), 0.0) AS revenue
  FROM o JOIN c ON o.customer_id = c.customer_id LEFT JOIN orv ON o.order_id = orv.order_id
  WHERE o.status = 'Completado' GROUP BY c.country
)
SELECT country, orders, shipping, revenue, 100.0 * shipping / nullif(revenue, 0) AS shipping_pct FROM g
