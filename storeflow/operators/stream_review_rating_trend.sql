WITH r AS (
  SELECT product_id, rating,
         strftime(CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(review_date, '%Y-%m-%d') AS DATE) END, '%Y-%m') AS month
  FROM reviews
)
SELECT product_id, month, count(*) AS reviews,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS valid_ratings,
       avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS avg_rating,
       count(*) FILTER (WHERE rating < 1 OR rating > 5) AS invalid_ratings
FROM r GROUP BY product_id, month
