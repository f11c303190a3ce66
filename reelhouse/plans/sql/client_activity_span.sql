SELECT client_id, min(rating_date) AS first_day, max(rating_date) AS last_day, count(*) AS ratings,
       count(DISTINCT movie_id) AS movies, avg(rating) AS mean_rating
FROM ratings GROUP BY client_id
