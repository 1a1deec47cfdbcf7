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
, od AS (
  SELECT o.*, orv.revenue FROM o LEFT JOIN orv ON o.order_id = orv.order_id WHERE o.d IS NOT NULL
)
SELECT strftime(d, '%Y-%m') AS month, count(*) AS orders,
       count(*) FILTER (WHERE status = 'Completado') AS completed_orders,
       count(DISTINCT customer_id) FILTER (WHERE status = 'Completado') AS buyers,
       coalesce(sum(revenue) FILTER (WHERE status = 'Completado'), 0.0) AS revenue,
       coalesce(sum(revenue) FILTER (WHERE status = 'Completado'), 0.0)
         / nullif(count(*) FILTER (WHERE status = 'Completado' AND revenue IS NOT NULL), 0) AS aov,
       100.0 * count(*) FILTER (WHERE status IN ('Cancelado', 'Reembolsado')) / count(*) AS cancelled_pct
FROM od GROUP BY 1
