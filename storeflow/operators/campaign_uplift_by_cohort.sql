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
v AS (
  SELECT o.*, strftime(d, '%Y-%m') AS month, (SELECT sum(net) FROM li WHERE li.order_id = o.order_id) AS value
  FROM o
  WHERE status = 'Completado' AND d IS NOT NULL AND customer_id IS NOT NULL
),
f AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY d, order_id) = 1
),
g AS (
  SELECT f.customer_id, f.month AS first_month, f.campaign_id IS NULL AS base, m.channel
  FROM f LEFT JOIN marketing_campaigns m USING (campaign_id)
  WHERE f.campaign_id IS NULL OR m.campaign_id IS NOT NULL
),
r AS (
  SELECT v.month, g.base, g.channel, coalesce(sum(v.value), 0) AS revenue
  FROM v JOIN g USING (customer_id)
  GROUP BY ALL
),
n AS (
  SELECT r.*,
         (SELECT count(*) FROM g WHERE NOT g.base AND g.channel IS NOT DISTINCT FROM r.channel AND first_month <= r.month) AS customers,
         (SELECT count(*) FROM g WHERE g.base AND first_month <= r.month) AS base_customers,
         coalesce((SELECT any_value(b.revenue) FROM r b WHERE b.base AND b.month = r.month), 0) AS base_revenue
  FROM r
  WHERE NOT r.base
)
SELECT month, channel, customers, revenue, revenue / customers AS revenue_per_customer,
       base_customers AS baseline_customers, base_revenue / nullif(base_customers, 0) AS baseline_per_customer,
       100 * (revenue / customers - base_revenue / nullif(base_customers, 0))
           / nullif(base_revenue / nullif(base_customers, 0), 0) AS uplift_pct
FROM n
