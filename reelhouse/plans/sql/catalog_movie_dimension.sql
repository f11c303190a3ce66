SELECT * FROM catalog_movies
