SELECT round(avg(r.rating) FILTER (WHERE m.hosted_at = 'AMAZON')
           - avg(r.rating) FILTER (WHERE m.hosted_at = 'NETFLIX'), 2) AS avg_evaluation_diff_plataforms
FROM ratings r JOIN movies m ON r.movie_id = m.id
