SELECT 'dates' AS table_name, strftime(date, '%Y-%m-%d') AS key_value, count(*) AS occurrences
FROM integrated_dates GROUP BY date HAVING count(*) > 1
UNION ALL
SELECT 'movies', id, count(*) FROM integrated_movies GROUP BY id HAVING count(*) > 1
