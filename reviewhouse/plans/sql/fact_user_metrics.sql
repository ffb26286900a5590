SELECT * FROM fact_user_metrics
