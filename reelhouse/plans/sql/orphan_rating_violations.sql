SELECT 'movie_id' AS foreign_key, movie_id AS key_value, count(*) AS ratings
FROM integrated_ratings r WHERE NOT EXISTS (SELECT 1 FROM integrated_movies m WHERE m.id = r.movie_id)
GROUP BY movie_id
UNION ALL
SELECT 'rating_date', strftime(rating_date, '%Y-%m-%d'), count(*)
FROM integrated_ratings r WHERE NOT EXISTS (SELECT 1 FROM integrated_dates d WHERE d.date = r.rating_date)
GROUP BY rating_date
