SELECT DISTINCT * FROM video_reviews
