SELECT * FROM dim_user WHERE user_id IN (SELECT user_id FROM fact_review WHERE stars >= 4)
