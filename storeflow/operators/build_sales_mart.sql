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
p AS (
  SELECT product_id, product_name, coalesce(unit_cost, 0.65 * unit_price) AS unit_cost,
         CASE WHEN translate(category, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'electrónica' THEN 'electronica'
              ELSE translate(category, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS category_clean
  FROM products
),
c AS (
  SELECT customer_id, acquisition_channel, translate(country, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS country FROM customers
)
SELECT li.order_item_id, li.order_id, li.product_id, o.customer_id, o.campaign_id, o.d AS order_date, o.status,
       coalesce(o.status = 'Completado', false) AS completed, o.payment_method, p.product_name, p.category_clean,
       CASE c.country WHEN 'arg.' THEN 'argentina' WHEN 'brazil' THEN 'brasil' WHEN 'ee.uu.' THEN 'estados unidos'
                      WHEN 'usa' THEN 'estados unidos' WHEN 'méxico' THEN 'mexico' ELSE c.country END AS country,
       c.acquisition_channel, m.channel AS campaign_channel, li.quantity, li.net,
       li.net - li.quantity * p.unit_cost AS margin
FROM li
LEFT JOIN o USING (order_id)
LEFT JOIN p ON li.product_id = p.product_id
LEFT JOIN c ON o.customer_id = c.customer_id
LEFT JOIN marketing_campaigns m ON o.campaign_id = m.campaign_id
