SELECT * FROM review_movies
