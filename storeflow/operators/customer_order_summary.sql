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
SELECT * FROM summ
