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
, r AS (SELECT campaign_id, sum(net) AS rev FROM cl WHERE campaign_id IS NOT NULL GROUP BY campaign_id)
, g AS (
  SELECT m.campaign_name, m.channel, m.budget_usd, coalesce(sum(r.rev), 0.0) AS revenue
  FROM marketing_campaigns m LEFT JOIN r ON m.campaign_id = r.campaign_id
  GROUP BY m.campaign_name, m.channel, m.budget_usd
)
SELECT campaign_name, channel, budget_usd, revenue, 100.0 * (revenue - budget_usd) / nullif(budget_usd, 0) AS roi_pct FROM g
