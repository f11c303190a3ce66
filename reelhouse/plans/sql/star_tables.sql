-- The loaded star schema (movies, dates, ratings) derived from the landing tables
-- block_lines, title_catalog and video_reviews, written for DuckDB. A sequential
-- restatement of the warehouse rules used to check the Spark jobs.
WITH
block_text AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM block_lines
),
block_marked AS (
  SELECT file_name, line_no, text,
         CASE WHEN suffix(trim(text), ':') THEN trim(replace(trim(text), ':', '')) END AS header_id
  FROM block_text
),
block_filled AS (
  SELECT *,
         last_value(header_id IGNORE NULLS) OVER (
           PARTITION BY file_name ORDER BY line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS movie_id
  FROM block_marked
),
block_fields AS (
  SELECT file_name, line_no, text, movie_id,
         nullif(trim(string_split(text, ',')[1]), '') AS client_id,
         nullif(trim(string_split(text, ',')[2]), '') AS rating_text,
         nullif(trim(string_split(text, ',')[3]), '') AS rating_date
  FROM block_filled
  WHERE header_id IS NULL
),
block_records AS (
  SELECT file_name, line_no, text, movie_id, client_id, rating_text,
         CASE WHEN regexp_full_match(rating_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN CAST(rating_text AS DOUBLE) END AS rating,
         rating_date
  FROM block_fields
),
block_fact AS (
  SELECT CASE WHEN regexp_full_match(rating_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(rating_date, '%Y-%m-%d') AS DATE) END AS rating_date,
         'NET' || client_id AS client_id, movie_id, rating
  FROM block_records
),
catalog_rows AS (
  SELECT CAST(movie_id AS VARCHAR) AS movie_id, CAST(year AS INTEGER) AS year, title
  FROM title_catalog
),
catalog_movies AS (
  SELECT movie_id AS id, title AS name, year AS launch_year, 'NETFLIX' AS hosted_at
  FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY title, year NULLS FIRST) AS pick
        FROM catalog_rows)
  WHERE pick = 1
),
review_rows AS (
  SELECT nullif(CAST(customer_id AS VARCHAR), '') AS customer_id,
         nullif(product_id, '') AS product_id,
         nullif(product_title, '') AS product_title,
         CAST(star_rating AS INTEGER) AS star_rating,
         nullif(review_date, '') AS review_date
  FROM video_reviews
),
review_movies AS (
  SELECT product_id AS id, min(product_title) AS name, CAST(NULL AS INTEGER) AS launch_year,
         'AMAZON' AS hosted_at
  FROM review_rows GROUP BY product_id
),
review_fact AS (
  SELECT CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(review_date, '%Y-%m-%d') AS DATE) END AS rating_date,
         'AMA' || customer_id AS client_id, product_id AS movie_id,
         CAST(star_rating AS DOUBLE) AS rating
  FROM review_rows
),
integrated_movies AS (
  SELECT * FROM catalog_movies WHERE id IS NOT NULL
  UNION ALL
  SELECT * FROM review_movies WHERE id IS NOT NULL
),
integrated_ratings AS (
  SELECT * FROM (SELECT * FROM block_fact UNION ALL SELECT * FROM review_fact)
  WHERE movie_id IS NOT NULL AND rating_date IS NOT NULL AND client_id IS NOT NULL
),
integrated_dates AS (
  SELECT date, CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
         CAST(year(date) AS INTEGER) AS year
  FROM (SELECT DISTINCT rating_date AS date FROM block_fact WHERE rating_date IS NOT NULL
        UNION
        SELECT DISTINCT rating_date FROM review_fact WHERE rating_date IS NOT NULL)
),
movies AS (
  SELECT id, substring(name, 1, 254) AS name, launch_year, hosted_at FROM integrated_movies
),
ratings AS (SELECT * FROM integrated_ratings),
dates AS (SELECT * FROM integrated_dates)
