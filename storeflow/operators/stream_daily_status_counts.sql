WITH o AS (
  SELECT DISTINCT order_id, customer_id, order_date, status, payment_method, shipping_cost, campaign_id,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d
  FROM shop_orders
)
SELECT d AS order_date, status, count(DISTINCT order_id) AS orders FROM o GROUP BY 1, 2
