SELECT u.is_elite, count(*) AS reviews, count(DISTINCT r.user_id) AS reviewers,
       count(DISTINCT r.business_id) AS businesses_reached, avg(r.stars) AS avg_stars
FROM fact_review r LEFT JOIN (SELECT user_id, bool_or(is_elite) AS is_elite FROM fact_user_metrics GROUP BY user_id) u
  ON r.user_id = u.user_id
GROUP BY u.is_elite
