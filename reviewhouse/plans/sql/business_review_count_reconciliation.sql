SELECT l.business_id, l.listed_review_count, coalesce(c.n, 0) AS counted_reviews,
       l.listed_review_count - coalesce(c.n, 0) AS gap
FROM (SELECT business_id, max(review_count) AS listed_review_count FROM business_listings WHERE business_id IS NOT NULL GROUP BY business_id) l
LEFT JOIN (SELECT business_id, count(DISTINCT review_id) AS n FROM review_posts WHERE review_id IS NOT NULL GROUP BY business_id) c
  ON l.business_id = c.business_id
