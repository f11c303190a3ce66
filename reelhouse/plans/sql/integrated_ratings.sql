SELECT * FROM integrated_ratings
