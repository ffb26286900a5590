SELECT review_id, user_id, business_id, stars, date FROM silver_review
