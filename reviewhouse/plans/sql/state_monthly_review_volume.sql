SELECT s.state, r.review_yearmonth, count(*) AS reviews, count(DISTINCT r.user_id) AS reviewers
FROM fact_review r JOIN (SELECT DISTINCT business_id, state FROM dim_business_data) s ON r.business_id = s.business_id
GROUP BY 1, 2
