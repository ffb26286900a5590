SELECT CAST(t.threshold AS BIGINT) AS threshold,
       (SELECT CAST(NULLIF(count(DISTINCT r.user_id), 0) AS BIGINT) FROM fact_review r
        WHERE r.stars >= t.threshold AND r.user_id IN (SELECT user_id FROM dim_user)) AS engaged_users
FROM range(1, 6) t(threshold)
