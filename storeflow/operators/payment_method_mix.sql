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
, g AS (
  SELECT strftime(o.d, '%Y-%m') AS month, o.payment_method, count(*) AS orders, coalesce(sum(orv.revenue), 0.0) AS revenue
  FROM o LEFT JOIN orv ON o.order_id = orv.order_id
  WHERE o.status = 'Completado' AND o.d IS NOT NULL GROUP BY 1, 2
)
SELECT month, payment_method, orders, revenue,
       100.0 * revenue / nullif(sum(revenue) OVER (PARTITION BY month), 0) AS share_pct FROM g
