SELECT review_yearmonth, count(DISTINCT user_id) AS active_users FROM fact_review GROUP BY review_yearmonth
