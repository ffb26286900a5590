SELECT * FROM silver_business
