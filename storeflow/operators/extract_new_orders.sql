WITH o AS (
  SELECT DISTINCT order_id, customer_id, order_date, status, payment_method, shipping_cost, campaign_id,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d
  FROM shop_orders
)
, mk AS (
  SELECT coalesce(max(last_processed_date), '1900-01-01') AS mark FROM etl_control WHERE process = 'sync_orders'
)
SELECT DISTINCT order_id, customer_id, d AS order_date, status FROM o, mk
WHERE d IS NOT NULL AND d > CAST(mark AS DATE)
