SELECT kind, count(*) FILTER (WHERE hit) AS review_rows, count(DISTINCT CASE WHEN hit THEN review_id END) AS review_ids
FROM (SELECT r.review_id,
             r.business_id NOT IN (SELECT business_id FROM dim_business_data) AS nb,
             r.user_id NOT IN (SELECT user_id FROM dim_user) AS nu
      FROM fact_review r) t,
     LATERAL (VALUES ('missing_business', nb), ('missing_user', nu), ('missing_both', nb AND nu)) k(kind, hit)
GROUP BY kind
