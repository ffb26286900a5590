SELECT * FROM silver_user
