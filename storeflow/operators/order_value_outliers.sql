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
, ov AS (
  SELECT order_id, customer_id, sum(net) AS order_value FROM cl GROUP BY order_id, customer_id HAVING sum(net) IS NOT NULL
),
q AS (SELECT quantile_cont(order_value, 0.25) AS q1, quantile_cont(order_value, 0.75) AS q3 FROM ov)
SELECT order_id, customer_id, order_value FROM ov, q
WHERE order_value < q1 - 1.5 * (q3 - q1) OR order_value > q3 + 1.5 * (q3 - q1)
