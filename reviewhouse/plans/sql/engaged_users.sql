SELECT review_yearmonth,
       CAST(NULLIF(count(DISTINCT CASE WHEN stars >= 4 AND user_id IN (SELECT user_id FROM dim_user) THEN user_id END), 0) AS BIGINT) AS engaged_users
FROM fact_review GROUP BY review_yearmonth
