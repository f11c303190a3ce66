SELECT CAST(m.n AS DOUBLE) / nullif(a.n, 0) * 100 AS percentagem
FROM (SELECT count(*) AS n FROM movies y WHERE y.hosted_at = 'AMAZON'
        AND y.name IN (SELECT name FROM movies WHERE hosted_at = 'NETFLIX' AND name IS NOT NULL)) m,
     (SELECT count(*) AS n FROM movies WHERE hosted_at = 'AMAZON') a
