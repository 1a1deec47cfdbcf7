WITH p AS (
  SELECT product_id, product_name, coalesce(unit_cost, 0.65 * unit_price) AS unit_cost,
         CASE WHEN translate(category, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'electrónica' THEN 'electronica'
              ELSE translate(category, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS category_clean
  FROM products
),
r AS (
  SELECT p.category_clean, rating < 3 AS low, list_distinct(regexp_extract_all(lower(comment), '[\p{L}\p{M}]+')) AS terms
  FROM reviews JOIN p USING (product_id)
  WHERE rating IN (1, 2, 4, 5)
),
n AS (
  SELECT category_clean, count(*) FILTER (low) AS l, count(*) FILTER (NOT low) AS h
  FROM r
  WHERE len(terms) > 0
  GROUP BY 1
),
t AS (
  SELECT category_clean, term, count(*) FILTER (low) AS low_reviews, count(*) FILTER (NOT low) AS high_reviews
  FROM (SELECT category_clean, low, unnest(terms) AS term FROM r)
  GROUP BY 1, 2
)
SELECT t.category_clean, term, low_reviews, high_reviews,
       ((low_reviews + 0.5) * (h - high_reviews + 0.5)) / ((high_reviews + 0.5) * (l - low_reviews + 0.5)) AS odds_ratio
FROM t JOIN n ON t.category_clean IS NOT DISTINCT FROM n.category_clean
WHERE low_reviews > 0
