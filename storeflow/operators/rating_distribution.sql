SELECT product_id,
       count(*) FILTER (WHERE rating = 1) AS r1, count(*) FILTER (WHERE rating = 2) AS r2,
       count(*) FILTER (WHERE rating = 3) AS r3, count(*) FILTER (WHERE rating = 4) AS r4,
       count(*) FILTER (WHERE rating = 5) AS r5,
       count(*) FILTER (WHERE rating < 1 OR rating > 5) AS invalid,
       count(*) FILTER (WHERE rating IS NULL) AS missing,
       avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS avg_valid
FROM reviews GROUP BY product_id
