SELECT m.launch_year, count(DISTINCT m.id) AS titles,
       count(DISTINCT m.id) FILTER (WHERE r.movie_id IS NOT NULL) AS rated_titles,
       count(r.movie_id) AS ratings, avg(r.rating) AS mean_rating
FROM movies m LEFT JOIN ratings r ON r.movie_id = m.id
WHERE m.hosted_at = 'NETFLIX' AND m.launch_year IS NOT NULL
GROUP BY m.launch_year
