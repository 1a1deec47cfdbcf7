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
cl AS (
  SELECT li.*, o.customer_id, o.d, o.campaign_id FROM li JOIN o USING (order_id) WHERE o.status = 'Completado'
),
r AS (
  SELECT *, CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(review_date, '%Y-%m-%d') AS DATE) END AS rd FROM reviews WHERE product_id IS NOT NULL
),
v AS (
  SELECT r.product_id, CASE WHEN r.rating BETWEEN 1 AND 5 THEN r.rating END AS rating,
         EXISTS (SELECT 1 FROM cl WHERE cl.customer_id = r.customer_id AND cl.product_id = r.product_id AND cl.d <= r.rd) AS ok
  FROM r
)
SELECT product_id, count(*) FILTER (ok) AS verified_reviews, count(*) FILTER (NOT ok) AS unverified_reviews,
       avg(rating) FILTER (ok) AS verified_rating, avg(rating) FILTER (NOT ok) AS unverified_rating
FROM v
GROUP BY product_id
