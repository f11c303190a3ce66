SELECT product_category,
       count(star_rating) FILTER (WHERE verified_purchase = 'Y') AS verified_reviews,
       count(star_rating) FILTER (WHERE verified_purchase = 'N') AS unverified_reviews,
       avg(star_rating) FILTER (WHERE verified_purchase = 'Y') AS verified_mean,
       avg(star_rating) FILTER (WHERE verified_purchase = 'N') AS unverified_mean,
       avg(star_rating) FILTER (WHERE verified_purchase = 'Y') - avg(star_rating) FILTER (WHERE verified_purchase = 'N') AS gap
FROM (SELECT DISTINCT * FROM video_reviews) GROUP BY product_category
