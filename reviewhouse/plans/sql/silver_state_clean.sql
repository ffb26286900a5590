SELECT * FROM silver_state
