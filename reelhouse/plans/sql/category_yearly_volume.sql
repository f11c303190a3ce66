SELECT product_category, CAST(year(d) AS INTEGER) AS year, count(*) AS reviews,
       count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products,
       avg(star_rating) AS mean_stars
FROM (SELECT DISTINCT * FROM video_reviews) v,
     LATERAL (SELECT CASE WHEN regexp_full_match(v.review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          THEN CAST(try_strptime(v.review_date, '%Y-%m-%d') AS DATE) END AS d)
WHERE d IS NOT NULL
GROUP BY product_category, year(d)
