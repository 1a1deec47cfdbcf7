WITH o AS (
  SELECT DISTINCT order_id, customer_id, order_date, status, payment_method, shipping_cost, campaign_id,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d
  FROM shop_orders
)
, co AS (
  SELECT DISTINCT order_id, customer_id, d FROM o
  WHERE status = 'Completado' AND customer_id IS NOT NULL AND d IS NOT NULL
)
, gp AS (
  SELECT customer_id, datediff('day', lag(d) OVER (PARTITION BY customer_id ORDER BY d), d) AS gap FROM co
)
SELECT cu.acquisition_channel, count(DISTINCT gp.customer_id) AS repeat_customers, count(*) AS gaps,
       avg(gap) AS avg_gap_days, quantile_cont(gap, 0.5) AS median_gap_days
FROM gp JOIN customers cu ON gp.customer_id = cu.customer_id
WHERE gap IS NOT NULL GROUP BY cu.acquisition_channel
