SELECT * FROM integrated_movies
