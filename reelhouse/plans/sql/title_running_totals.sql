SELECT movie_id, rating_date, day_ratings,
       sum(day_ratings) OVER (PARTITION BY movie_id ORDER BY rating_date) AS running_ratings
FROM (SELECT movie_id, rating_date, count(*) AS day_ratings FROM ratings GROUP BY 1, 2)
