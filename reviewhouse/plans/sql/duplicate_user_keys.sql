SELECT user_id, count(*) AS n FROM silver_user GROUP BY user_id HAVING count(*) > 1
