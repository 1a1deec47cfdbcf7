WITH p AS (
  SELECT product_id, product_name,
         CASE WHEN translate(category, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'electrónica' THEN 'electronica' ELSE translate(category, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS category_clean,
         unit_cost IS NULL AS cost_estimated,
         coalesce(unit_cost, 0.65 * unit_price) AS unit_cost,
         unit_price AS list_price, active
  FROM products
)
, q AS (
  SELECT quantile_cont(list_price, 0.25) AS q1, quantile_cont(list_price, 0.75) AS q3 FROM p WHERE list_price IS NOT NULL
)
SELECT p.product_id, p.product_name, p.category_clean, p.list_price AS unit_price
FROM p, q WHERE p.list_price < q1 - 1.5 * (q3 - q1) OR p.list_price > q3 + 1.5 * (q3 - q1)
