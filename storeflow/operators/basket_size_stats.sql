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
, po AS (
  SELECT order_id, d, count(*) AS n_lines, coalesce(sum(quantity), 0) AS units FROM cl WHERE d IS NOT NULL GROUP BY order_id, d
)
SELECT strftime(d, '%Y-%m') AS month, count(*) AS orders, avg(n_lines) AS avg_lines, avg(units) AS avg_units,
       max(n_lines) AS max_lines
FROM po GROUP BY 1
