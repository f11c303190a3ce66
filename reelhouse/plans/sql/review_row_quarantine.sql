SELECT DISTINCT review_id, file_name,
       CASE WHEN nullif(product_id, '') IS NULL THEN 'no_product'
            WHEN customer_id IS NULL THEN 'no_customer'
            WHEN NOT coalesce(regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                              AND try_strptime(review_date, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date'
            WHEN star_rating IS NULL THEN 'no_rating'
       END AS reason
FROM video_reviews
WHERE reason IS NOT NULL
