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
, b AS (SELECT customer_id, sum(net) AS rev FROM cl WHERE customer_id IS NOT NULL GROUP BY customer_id),
ltv AS (
  SELECT cu.acquisition_channel, count(*) AS customers, sum(b.rev) AS revenue, avg(b.rev) AS ltv
  FROM b JOIN customers cu ON b.customer_id = cu.customer_id GROUP BY cu.acquisition_channel
)
SELECT acquisition_channel, customers, revenue, ltv FROM ltv
