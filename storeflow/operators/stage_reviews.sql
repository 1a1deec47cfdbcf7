SELECT review_id, product_id, customer_id, rating, CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(review_date, '%Y-%m-%d') AS DATE) END AS review_date, comment,
       coalesce(rating BETWEEN 1 AND 5, TRUE) AS rating_valid
FROM reviews
