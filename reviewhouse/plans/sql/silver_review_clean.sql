SELECT * FROM silver_review
