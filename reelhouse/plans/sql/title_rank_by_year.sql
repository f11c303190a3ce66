SELECT * FROM (
  SELECT platform, year, name, ratings, CAST(rank() OVER (PARTITION BY platform, year ORDER BY ratings DESC) AS INTEGER) AS title_rank
  FROM (SELECT m.hosted_at AS platform, CAST(year(r.rating_date) AS INTEGER) AS year, m.name, count(*) AS ratings
        FROM ratings r JOIN movies m ON r.movie_id = m.id GROUP BY 1, 2, 3))
WHERE title_rank <= 10
