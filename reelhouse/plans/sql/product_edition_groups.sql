SELECT product_parent, count(DISTINCT product_id) AS products, count(DISTINCT product_title) AS titles,
       min(product_title) AS first_title, count(*) AS reviews, avg(star_rating) AS mean_stars
FROM (SELECT DISTINCT * FROM video_reviews) GROUP BY product_parent
