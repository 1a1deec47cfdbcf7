WITH p AS (
  SELECT product_id, product_name,
         CASE WHEN translate(category, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'electrónica' THEN 'electronica' ELSE translate(category, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS category_clean,
         unit_cost IS NULL AS cost_estimated,
         coalesce(unit_cost, 0.65 * unit_price) AS unit_cost,
         unit_price AS list_price, active
  FROM products
)
, q AS (
  SELECT category_clean, count(*) AS n, quantile_cont(list_price, 0.25) AS q1, quantile_cont(list_price, 0.5) AS median,
         quantile_cont(list_price, 0.75) AS q3
  FROM p WHERE list_price IS NOT NULL GROUP BY category_clean
),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q),
wh AS (
  SELECT f.category_clean, min(CASE WHEN p.list_price >= f.lower_fence THEN p.list_price END) AS lower_whisker,
         max(CASE WHEN p.list_price <= f.upper_fence THEN p.list_price END) AS upper_whisker
  FROM p JOIN f ON p.category_clean IS NOT DISTINCT FROM f.category_clean
  WHERE p.list_price IS NOT NULL GROUP BY f.category_clean
)
SELECT f.category_clean, n AS n_products, q1, median, q3, lower_fence, upper_fence, lower_whisker, upper_whisker
FROM f JOIN wh ON f.category_clean IS NOT DISTINCT FROM wh.category_clean
