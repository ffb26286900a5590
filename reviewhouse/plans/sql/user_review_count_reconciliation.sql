SELECT l.user_id, l.stated_review_count, coalesce(c.n, 0) AS counted_reviews,
       l.stated_review_count - coalesce(c.n, 0) AS gap
FROM (SELECT user_id, max(review_count) AS stated_review_count FROM reviewer_profiles WHERE user_id IS NOT NULL GROUP BY user_id) l
LEFT JOIN (SELECT user_id, count(DISTINCT review_id) AS n FROM review_posts WHERE review_id IS NOT NULL GROUP BY user_id) c
  ON l.user_id = c.user_id
