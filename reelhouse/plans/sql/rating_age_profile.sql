SELECT CAST(year(r.rating_date) - m.launch_year AS INTEGER) AS age_years, count(*) AS ratings, avg(r.rating) AS mean_rating
FROM ratings r JOIN movies m ON r.movie_id = m.id
WHERE m.hosted_at = 'NETFLIX' AND m.launch_year IS NOT NULL
GROUP BY 1
