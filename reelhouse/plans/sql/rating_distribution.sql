SELECT platform, rating, count(*) AS ratings,
       count(*) / sum(count(*)) OVER (PARTITION BY platform) AS share
FROM (SELECT CASE WHEN client_id LIKE 'AMA%' THEN 'AMAZON' WHEN client_id LIKE 'NET%' THEN 'NETFLIX' END AS platform, rating
      FROM ratings) WHERE platform IS NOT NULL
GROUP BY platform, rating
