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
SELECT strftime(d, '%m') AS month_of_year,
       CASE dayofweek(d) WHEN 0 THEN 'Domingo' WHEN 1 THEN 'Lunes' WHEN 2 THEN 'Martes'
            WHEN 3 THEN 'Miercoles' WHEN 4 THEN 'Jueves' WHEN 5 THEN 'Viernes' WHEN 6 THEN 'Sabado' END AS weekday,
       sum(net) AS revenue
FROM cl GROUP BY 1, 2
