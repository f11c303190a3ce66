SELECT name, amazon_mean, netflix_mean, amazon_ratings, netflix_ratings, amazon_mean - netflix_mean AS gap
FROM (
  SELECT m.name,
         avg(r.rating) FILTER (WHERE m.hosted_at = 'AMAZON') AS amazon_mean,
         avg(r.rating) FILTER (WHERE m.hosted_at = 'NETFLIX') AS netflix_mean,
         count(r.rating) FILTER (WHERE m.hosted_at = 'AMAZON') AS amazon_ratings,
         count(r.rating) FILTER (WHERE m.hosted_at = 'NETFLIX') AS netflix_ratings
  FROM movies m LEFT JOIN ratings r ON r.movie_id = m.id
  WHERE m.name IS NOT NULL
  GROUP BY m.name
  HAVING count(DISTINCT m.hosted_at) = 2)
