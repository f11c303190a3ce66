SELECT 'movies' AS table_name, 'id' AS column_name, 100 AS limit_chars, count(*) FILTER (WHERE length(id) > 100) AS violations FROM movies
UNION ALL SELECT 'movies', 'name', 255, count(*) FILTER (WHERE length(name) > 255) FROM movies
UNION ALL SELECT 'movies', 'hosted_at', 100, count(*) FILTER (WHERE length(hosted_at) > 100) FROM movies
UNION ALL SELECT 'ratings', 'client_id', 100, count(*) FILTER (WHERE length(client_id) > 100) FROM ratings
UNION ALL SELECT 'ratings', 'movie_id', 100, count(*) FILTER (WHERE length(movie_id) > 100) FROM ratings
