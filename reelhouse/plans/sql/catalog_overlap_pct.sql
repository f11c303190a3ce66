SELECT CAST(p.n AS DOUBLE) / nullif(a.n, 0) * 100 AS percentagem
FROM (SELECT count(*) AS n FROM movies x JOIN movies y ON x.name = y.name
      WHERE x.hosted_at = 'NETFLIX' AND y.hosted_at = 'AMAZON') p,
     (SELECT count(*) AS n FROM movies WHERE hosted_at = 'AMAZON') a
