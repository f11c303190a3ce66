SELECT (SELECT launch_year FROM movies GROUP BY launch_year
        ORDER BY count(launch_year) DESC, launch_year ASC NULLS LAST LIMIT 1) AS year_with_most_launches
