SELECT 'dates' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS violations FROM dates
UNION ALL SELECT 'dates', 'day', count(*) FILTER (WHERE day IS NULL) FROM dates
UNION ALL SELECT 'dates', 'month', count(*) FILTER (WHERE month IS NULL) FROM dates
UNION ALL SELECT 'dates', 'year', count(*) FILTER (WHERE year IS NULL) FROM dates
UNION ALL SELECT 'movies', 'id', count(*) FILTER (WHERE id IS NULL) FROM integrated_movies
UNION ALL SELECT 'movies', 'name', count(*) FILTER (WHERE name IS NULL) FROM integrated_movies
UNION ALL SELECT 'movies', 'hosted_at', count(*) FILTER (WHERE hosted_at IS NULL) FROM integrated_movies
UNION ALL SELECT 'ratings', 'rating_date', count(*) FILTER (WHERE rating_date IS NULL) FROM ratings
UNION ALL SELECT 'ratings', 'client_id', count(*) FILTER (WHERE client_id IS NULL) FROM ratings
UNION ALL SELECT 'ratings', 'movie_id', count(*) FILTER (WHERE movie_id IS NULL) FROM ratings
