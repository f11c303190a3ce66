SELECT date, CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
       CAST(year(date) AS INTEGER) AS year
FROM (SELECT DISTINCT rating_date AS date FROM block_fact)
