WITH o AS (
  SELECT DISTINCT order_id, customer_id, order_date, status, payment_method, shipping_cost, campaign_id,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d
  FROM shop_orders
)
, co AS (
  SELECT DISTINCT order_id, customer_id, d FROM o
  WHERE status = 'Completado' AND customer_id IS NOT NULL AND d IS NOT NULL
)
, cm AS (SELECT DISTINCT customer_id, year(d) * 12 + month(d) - 1 AS m FROM co),
cc AS (SELECT customer_id, m, min(m) OVER (PARTITION BY customer_id) AS cohort FROM cm),
g AS (SELECT cohort, m - cohort AS months_since, count(*) AS active_customers FROM cc GROUP BY 1, 2),
sz AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM cc GROUP BY cohort)
SELECT strftime(make_date(CAST(g.cohort // 12 AS BIGINT), CAST(g.cohort % 12 + 1 AS BIGINT), 1), '%Y-%m') AS cohort_month,
       CAST(months_since AS INTEGER) AS months_since, active_customers, cohort_size,
       100.0 * active_customers / cohort_size AS retention_pct
FROM g JOIN sz ON g.cohort = sz.cohort
