, activity AS (SELECT DISTINCT client_id, CAST(date_trunc('month', rating_date) AS DATE) AS month FROM ratings),
cohort AS (SELECT client_id, min(month) AS cohort_month FROM activity GROUP BY client_id),
size AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER) AS months_since,
       count(*) AS active_clients, s.cohort_size
FROM activity a JOIN cohort c USING (client_id) JOIN size s USING (cohort_month)
GROUP BY c.cohort_month, months_since, s.cohort_size
