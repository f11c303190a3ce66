, daily AS (
  SELECT CASE WHEN client_id LIKE 'AMA%' THEN 'AMAZON' ELSE 'NETFLIX' END AS platform, rating_date AS day, count(*) AS n
  FROM ratings WHERE client_id LIKE 'AMA%' OR client_id LIKE 'NET%' GROUP BY 1, 2),
span AS (SELECT platform, min(day) AS first, max(day) AS last FROM daily GROUP BY platform),
cal AS (SELECT platform, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
dense AS (SELECT c.platform, c.day, coalesce(d.n, 0) AS ratings FROM cal c LEFT JOIN daily d USING (platform, day))
SELECT platform, day, ratings,
       avg(ratings) OVER (PARTITION BY platform ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS avg_7d
FROM dense
