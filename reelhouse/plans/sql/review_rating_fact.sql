SELECT * FROM review_fact
