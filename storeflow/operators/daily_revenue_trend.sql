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
, dd AS (SELECT d, sum(net) AS rev FROM cl WHERE d IS NOT NULL GROUP BY d),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM dd),
f AS (SELECT cal.day, coalesce(dd.rev, 0.0) AS revenue FROM cal LEFT JOIN dd ON cal.day = dd.d)
SELECT day, revenue, avg(revenue) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d FROM f
