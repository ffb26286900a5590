SELECT m.cohort_year, count(*) AS users, count(t.user_id) AS active_users,
       CAST(coalesce(sum(t.n), 0) AS BIGINT) AS reviews, sum(t.star_sum) / sum(t.star_n) AS avg_stars
FROM (SELECT DISTINCT user_id, CASE WHEN regexp_matches(member_since, '^[0-9]{4}-') THEN CAST(substr(member_since, 1, 4) AS BIGINT) END AS cohort_year
      FROM silver_user WHERE user_id IS NOT NULL) m
LEFT JOIN (SELECT user_id, count(*) AS n, sum(stars) AS star_sum, count(stars) AS star_n FROM fact_review GROUP BY user_id) t
  ON m.user_id = t.user_id
GROUP BY m.cohort_year
