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
  SELECT products.product_id, any_value(product_name) AS product_name, coalesce(round(sum(cl.net), 6), 0) AS revenue
  FROM products LEFT JOIN cl USING (product_id)
  GROUP BY products.product_id
),
s AS (
  SELECT *, 100.0 * coalesce((SELECT sum(b.revenue) FROM r b WHERE b.revenue > 0 AND b.revenue > r.revenue), 0)
            / (SELECT sum(revenue) FROM r WHERE revenue > 0) AS above
  FROM r
)
SELECT product_id, product_name, revenue, above AS revenue_above_pct,
       CASE WHEN above < 80 THEN 'A' WHEN above < 95 THEN 'B' ELSE 'C' END AS abc_class
FROM s
