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
p AS (
  SELECT product_id, product_name,
         CASE WHEN translate(category, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'electrónica' THEN 'electronica' ELSE translate(category, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS category_clean,
         unit_cost IS NULL AS cost_estimated,
         coalesce(unit_cost, 0.65 * unit_price) AS unit_cost,
         unit_price AS list_price, active
  FROM products
),
cl AS (
  SELECT li.*, o.customer_id, o.d, o.payment_method, o.campaign_id, o.shipping_cost
  FROM li JOIN o ON li.order_id = o.order_id
  WHERE o.status = 'Completado'
),
clp AS (
  SELECT cl.*, p.product_name, p.category_clean, p.cost_estimated, p.unit_cost, p.list_price,
         cl.net - cl.quantity * p.unit_cost AS margin
  FROM cl JOIN p ON cl.product_id = p.product_id
)
SELECT strftime(d, '%Y-%m') AS month, category_clean, sum(net) AS revenue, sum(margin) AS margin,
       100.0 * sum(margin) / nullif(sum(net), 0) AS margin_pct
FROM clp GROUP BY 1, 2
