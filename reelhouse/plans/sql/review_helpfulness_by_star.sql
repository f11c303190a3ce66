SELECT star_rating, count(*) AS reviews, sum(helpful_votes)::BIGINT AS helpful_votes,
       sum(total_votes)::BIGINT AS total_votes,
       CASE WHEN sum(total_votes) <> 0 THEN sum(helpful_votes) / sum(total_votes) END AS helpful_ratio
FROM (SELECT DISTINCT * FROM video_reviews) GROUP BY star_rating
