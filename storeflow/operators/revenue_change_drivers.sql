WITH o AS (
  SELECT DISTINCT order_id, customer_id, status, payment_method, campaign_id,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d
  FROM shop_orders
),
li AS (
  SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price, discount_pct,
         quantity * unit_price * (1 - discount_pct / 100.0) AS net
  FROM order_items
),
p AS (
  SELECT product_id, product_name, coalesce(unit_cost, 0.65 * unit_price) AS unit_cost,
         CASE WHEN translate(category, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'electrónica' THEN 'electronica'
              ELSE translate(category, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS category_clean
  FROM products
),
cl AS (
  SELECT li.*, o.customer_id, o.d, o.campaign_id FROM li JOIN o USING (order_id) WHERE o.status = 'Completado'
),
pm AS (
  SELECT cl.product_id, p.category_clean, date_trunc('month', cl.d) AS m, sum(cl.quantity) AS units, sum(cl.net) AS revenue
  FROM cl JOIN p USING (product_id)
  WHERE cl.d IS NOT NULL AND cl.net IS NOT NULL
  GROUP BY ALL
),
j AS (
  SELECT coalesce(n.m, b.m + INTERVAL 1 YEAR) AS m, coalesce(n.category_clean, b.category_clean) AS category_clean,
         n.revenue AS r1, b.revenue AS r0, n.units AS u1, b.units AS u0,
         coalesce(n.units > 0 AND b.units > 0, false) AS matched
  FROM pm n FULL JOIN pm b ON n.product_id = b.product_id AND n.m = b.m + INTERVAL 1 YEAR
)
SELECT strftime(m, '%Y-%m') AS month, category_clean, sum(r1) AS revenue, sum(r0) AS prev_revenue,
       coalesce(sum((u1 - u0) * r0 / u0) FILTER (matched), 0) AS volume_effect,
       coalesce(sum((r1 / u1 - r0 / u0) * u1) FILTER (matched), 0) AS price_effect,
       coalesce(sum(coalesce(r1, 0) - coalesce(r0, 0)) FILTER (NOT matched), 0) AS range_effect
FROM j
GROUP BY 1, 2
HAVING count(r1) > 0 AND count(r0) > 0
