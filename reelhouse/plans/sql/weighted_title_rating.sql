, joined AS (SELECT m.name, r.rating FROM ratings r JOIN movies m ON r.movie_id = m.id WHERE r.rating IS NOT NULL),
overall AS (SELECT avg(rating) AS c FROM joined)
SELECT name, count(*) AS votes, avg(rating) AS mean_rating,
       (count(*) * avg(rating) + 100 * (SELECT c FROM overall)) / (count(*) + 100) AS weighted_rating
FROM joined GROUP BY name
