WITH o AS (
  SELECT DISTINCT order_id, customer_id, order_date, status,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d
  FROM shop_orders
)
, co AS (
  SELECT DISTINCT order_id, customer_id, d FROM o
  WHERE status = 'Completado' AND customer_id IS NOT NULL AND d IS NOT NULL
)
, gp AS (
  SELECT customer_id, d, datediff('day', lag(d) OVER (PARTITION BY customer_id ORDER BY d), d) AS gap FROM co
)
, per AS (
  SELECT customer_id, count(*) AS completed_orders, max(d) AS last_order_date,
         quantile_cont(gap, 0.5) AS median_gap_days
  FROM gp GROUP BY customer_id HAVING count(*) >= 2
)
SELECT per.customer_id, per.completed_orders, per.last_order_date,
       CAST(datediff('day', per.last_order_date, a.as_of) AS INTEGER) AS days_since_last_order,
       per.median_gap_days,
       datediff('day', per.last_order_date, a.as_of) > per.median_gap_days AS overdue
FROM per, (SELECT max(d) AS as_of FROM o) a
