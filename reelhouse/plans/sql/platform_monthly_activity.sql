SELECT CASE WHEN client_id LIKE 'AMA%' THEN 'AMAZON' WHEN client_id LIKE 'NET%' THEN 'NETFLIX' END AS platform,
       CAST(date_trunc('month', rating_date) AS DATE) AS month, count(*) AS ratings,
       count(DISTINCT client_id) AS clients, count(DISTINCT movie_id) AS movies, avg(rating) AS mean_rating
FROM ratings WHERE client_id LIKE 'AMA%' OR client_id LIKE 'NET%' GROUP BY 1, 2
