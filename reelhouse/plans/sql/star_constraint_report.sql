SELECT 'dates' AS table_name, 'not_null' AS rule,
       count(*) FILTER (WHERE date IS NULL OR day IS NULL OR month IS NULL OR year IS NULL) AS violations, true AS blocking
FROM integrated_dates
UNION ALL SELECT 'movies', 'not_null', count(*) FILTER (WHERE id IS NULL OR name IS NULL OR hosted_at IS NULL), true FROM integrated_movies
UNION ALL SELECT 'ratings', 'not_null', count(*) FILTER (WHERE rating_date IS NULL OR client_id IS NULL OR movie_id IS NULL), true FROM integrated_ratings
UNION ALL SELECT 'dates', 'primary_key', (SELECT count(*) FROM (SELECT date FROM integrated_dates GROUP BY date HAVING count(*) > 1)), false
UNION ALL SELECT 'movies', 'primary_key', (SELECT count(*) FROM (SELECT id FROM integrated_movies GROUP BY id HAVING count(*) > 1)), false
UNION ALL SELECT 'ratings', 'foreign_key_movies', (SELECT count(*) FROM integrated_ratings r WHERE NOT EXISTS (SELECT 1 FROM integrated_movies m WHERE m.id = r.movie_id)), false
UNION ALL SELECT 'ratings', 'foreign_key_dates', (SELECT count(*) FROM integrated_ratings r WHERE NOT EXISTS (SELECT 1 FROM integrated_dates d WHERE d.date = r.rating_date)), false
UNION ALL SELECT 'movies', 'length', count(*) FILTER (WHERE length(id) > 100 OR length(name) > 255 OR length(hosted_at) > 100), true FROM movies
UNION ALL SELECT 'ratings', 'length', count(*) FILTER (WHERE length(client_id) > 100 OR length(movie_id) > 100), true FROM ratings
