WITH pc AS (
  SELECT customer_id, count(*) AS n
  FROM (SELECT DISTINCT order_id, customer_id FROM shop_orders
        WHERE status = 'Completado' AND customer_id IS NOT NULL)
  GROUP BY customer_id
)
SELECT count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       count(*) FILTER (WHERE n = 1) AS one_time_customers,
       100.0 * count(*) FILTER (WHERE n >= 2) / nullif(count(*), 0) AS repeat_pct
FROM pc
