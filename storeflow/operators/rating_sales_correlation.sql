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
cl AS (
  SELECT li.*, o.customer_id, o.d, o.payment_method, o.campaign_id, o.shipping_cost
  FROM li JOIN o ON li.order_id = o.order_id
  WHERE o.status = 'Completado'
)
, u AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units FROM cl GROUP BY product_id),
rv AS (
  SELECT product_id, count(rating) AS review_count, avg(rating) AS avg_rating
  FROM reviews WHERE rating IS NULL OR rating BETWEEN 1 AND 5 GROUP BY product_id
),
per AS (
  SELECT pr.product_id, pr.product_name, u.units, rv.review_count, rv.avg_rating
  FROM u JOIN rv ON u.product_id = rv.product_id JOIN products pr ON pr.product_id = u.product_id
)
, k AS (
  SELECT CAST(units AS DOUBLE) AS x, avg_rating AS y,
         rank() OVER (ORDER BY units) + (count(*) OVER (PARTITION BY units) - 1) / 2.0 AS rx,
         rank() OVER (ORDER BY avg_rating) + (count(*) OVER (PARTITION BY avg_rating) - 1) / 2.0 AS ry
  FROM per WHERE units IS NOT NULL AND avg_rating IS NOT NULL
)
SELECT count(*) AS products,
       CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(y, x) END AS pearson,
       CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(ry, rx) END AS spearman
FROM k
