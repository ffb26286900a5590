SELECT p.review_yearmonth, p.active_users,
       (SELECT CAST(NULLIF(count(DISTINCT r.user_id), 0) AS BIGINT) FROM fact_review r
        WHERE r.review_yearmonth = p.review_yearmonth AND r.review_year IN (2021, 2022) AND r.stars >= 4
          AND r.user_id IN (SELECT user_id FROM dim_user)) AS engaged_users,
       p.review_count
FROM (SELECT review_yearmonth, count(DISTINCT user_id) AS active_users, count(review_id) AS review_count
      FROM fact_review WHERE review_year IN (2021, 2022) AND stars IN (4.0, 5.0) GROUP BY review_yearmonth) p
