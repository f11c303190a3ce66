WITH pairs AS (
  SELECT DISTINCT 'NETFLIX' AS platform, CAST(movie_id AS VARCHAR) AS id, title FROM title_catalog
  UNION
  SELECT DISTINCT 'AMAZON', product_id, product_title FROM video_reviews WHERE nullif(product_id, '') IS NOT NULL
)
SELECT platform, 'id_many_titles' AS kind, id AS value, count(DISTINCT title) AS distinct_count
FROM pairs GROUP BY platform, id HAVING count(DISTINCT title) >= 2
UNION ALL
SELECT platform, 'title_many_ids', title, count(DISTINCT id)
FROM pairs WHERE title IS NOT NULL GROUP BY platform, title HAVING count(DISTINCT id) >= 2
