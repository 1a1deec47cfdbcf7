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
, co AS (
  SELECT DISTINCT order_id, customer_id, d FROM o
  WHERE status = 'Completado' AND customer_id IS NOT NULL AND d IS NOT NULL
),
f AS (
  SELECT co.*, row_number() OVER (PARTITION BY co.customer_id ORDER BY co.d, co.order_id) = 1 AS is_new,
         orv.revenue FROM co LEFT JOIN orv ON co.order_id = orv.order_id
)
SELECT strftime(d, '%Y-%m') AS month,
       count(*) FILTER (WHERE is_new) AS new_customers,
       count(DISTINCT customer_id) FILTER (WHERE NOT is_new) AS returning_customers,
       coalesce(sum(revenue) FILTER (WHERE is_new), 0.0) AS new_revenue,
       coalesce(sum(revenue) FILTER (WHERE NOT is_new), 0.0) AS returning_revenue
FROM f GROUP BY 1
