WITH c AS (
  SELECT customer_id, first_name, last_name, email, CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END AS signup_date, city,
         CASE translate(country, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') WHEN 'arg.' THEN 'argentina' WHEN 'brazil' THEN 'brasil'
              WHEN 'ee.uu.' THEN 'estados unidos' WHEN 'usa' THEN 'estados unidos'
              WHEN 'méxico' THEN 'mexico' ELSE translate(country, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS country,
         segment, acquisition_channel
  FROM customers
),
cr AS (
  SELECT c.*, CAST(row_number() OVER (
           PARTITION BY email, CASE WHEN email IS NULL THEN customer_id END
           ORDER BY signup_date ASC NULLS FIRST, customer_id) AS INTEGER) AS email_rank
  FROM c
)
, e AS (
  SELECT email, customer_id, email_rank, count(*) OVER (PARTITION BY email) AS accounts,
         max(CASE WHEN email_rank = 1 THEN customer_id END) OVER (PARTITION BY email) AS primary_customer_id
  FROM cr WHERE email IS NOT NULL
)
SELECT * FROM e WHERE accounts >= 2
