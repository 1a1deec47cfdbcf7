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
)
, g AS (
  SELECT o.payment_method, p.category_clean, count(*) AS total_lines,
         count(*) FILTER (WHERE o.status IN ('Cancelado', 'Reembolsado')) AS cancelled_lines
  FROM li JOIN o ON li.order_id = o.order_id JOIN p ON li.product_id = p.product_id
  WHERE o.payment_method IS NOT NULL AND p.category_clean IS NOT NULL
  GROUP BY 1, 2
)
SELECT payment_method, category_clean, total_lines, cancelled_lines,
       100.0 * cancelled_lines / total_lines AS cancelled_pct
FROM g WHERE cancelled_lines > 0
