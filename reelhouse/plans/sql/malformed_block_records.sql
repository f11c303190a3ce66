SELECT file_name, line_no, text AS line,
       CASE WHEN trim(text) = '' THEN 'blank'
            WHEN movie_id IS NULL THEN 'no_movie'
            WHEN client_id IS NULL THEN 'no_client'
            WHEN NOT coalesce(regexp_full_match(rating_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                              AND try_strptime(rating_date, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date'
            WHEN rating IS NULL THEN 'bad_rating'
            WHEN rating NOT IN (1, 2, 3, 4, 5) THEN 'out_of_range'
       END AS reason
FROM block_records
WHERE reason IS NOT NULL
