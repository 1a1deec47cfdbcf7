WITH p AS (
  SELECT product_id, product_name,
         CASE WHEN translate(category, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'electrónica' THEN 'electronica' ELSE translate(category, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS category_clean,
         unit_cost IS NULL AS cost_estimated,
         coalesce(unit_cost, 0.65 * unit_price) AS unit_cost,
         unit_price AS list_price, active
  FROM products
)
SELECT product_id, product_name, category_clean, cost_estimated, unit_cost, list_price AS unit_price, active FROM p
