, daily AS (
  SELECT DISTINCT CASE WHEN client_id LIKE 'AMA%' THEN 'AMAZON' ELSE 'NETFLIX' END AS platform, rating_date AS day
  FROM ratings WHERE client_id LIKE 'AMA%' OR client_id LIKE 'NET%'),
span AS (SELECT platform, min(day) AS first, max(day) AS last FROM daily GROUP BY platform),
cal AS (SELECT platform, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day, first, last FROM span)
SELECT platform, day FROM cal c
WHERE day > first AND day < last AND NOT EXISTS (SELECT 1 FROM daily d WHERE d.platform = c.platform AND d.day = c.day)
