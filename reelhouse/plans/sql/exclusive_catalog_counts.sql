SELECT p.platform, count(*) AS titles, s.shared, count(*) - s.shared AS exclusive
FROM (SELECT DISTINCT hosted_at AS platform, name FROM movies WHERE name IS NOT NULL) p,
     (SELECT count(*) AS shared FROM (SELECT name FROM movies WHERE name IS NOT NULL GROUP BY name
                                      HAVING count(DISTINCT hosted_at) = 2)) s
GROUP BY p.platform, s.shared
