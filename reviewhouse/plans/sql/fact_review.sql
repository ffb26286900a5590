SELECT * FROM fact_review
