SELECT file_name, min(feed) AS feed, count(DISTINCT landed_at) AS deliveries, count(*) AS log_rows,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM file_arrivals GROUP BY file_name
