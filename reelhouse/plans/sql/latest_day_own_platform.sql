SELECT p.platform, p.latest_day, count(*) AS evaluations, count(DISTINCT r.movie_id) AS distinct_movies
FROM (SELECT CASE WHEN client_id LIKE 'AMA%' THEN 'AMAZON' ELSE 'NETFLIX' END AS platform,
             max(rating_date) AS latest_day
      FROM ratings WHERE client_id LIKE 'AMA%' OR client_id LIKE 'NET%' GROUP BY 1) p
JOIN ratings r ON r.rating_date = p.latest_day
  AND r.client_id LIKE CASE p.platform WHEN 'AMAZON' THEN 'AMA%' ELSE 'NET%' END
GROUP BY p.platform, p.latest_day
