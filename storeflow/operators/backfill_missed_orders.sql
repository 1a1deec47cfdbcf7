WITH o AS (
  SELECT DISTINCT order_id, customer_id, status, payment_method, campaign_id,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d
  FROM shop_orders
),
marked AS (
  SELECT *, max(d) OVER (ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM o
)
SELECT order_id, customer_id, d AS order_date, status, mark, date_diff('day', d, mark) AS days_late
FROM marked
WHERE d IS NULL OR d < mark
