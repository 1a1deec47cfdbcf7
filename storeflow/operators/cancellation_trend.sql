WITH o AS (
  SELECT DISTINCT order_id, customer_id, order_date, status, payment_method, shipping_cost, campaign_id,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d
  FROM shop_orders
)
SELECT strftime(d, '%Y-%m') AS month, payment_method, count(*) AS orders,
       count(*) FILTER (WHERE status IN ('Cancelado', 'Reembolsado')) AS cancelled,
       100.0 * count(*) FILTER (WHERE status IN ('Cancelado', 'Reembolsado')) / count(*) AS cancelled_pct
FROM o WHERE d IS NOT NULL GROUP BY 1, 2
