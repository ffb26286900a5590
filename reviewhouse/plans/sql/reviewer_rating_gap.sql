SELECT s.user_id, s.stated_average, r.reviews, r.review_avg, r.review_avg - s.stated_average AS gap
FROM (SELECT user_id, max(average_stars) AS stated_average FROM reviewer_profiles WHERE user_id IS NOT NULL GROUP BY user_id) s
JOIN (SELECT user_id, count(*) AS reviews, avg(stars) AS review_avg FROM fact_review WHERE stars IS NOT NULL GROUP BY user_id) r
  ON s.user_id = r.user_id
