SELECT f.business_id, f.stars AS listing_stars, r.reviews, r.review_avg, r.review_avg - f.stars AS drift
FROM fact_business_data f
JOIN (SELECT business_id, count(*) AS reviews, avg(stars) AS review_avg FROM fact_review WHERE stars IS NOT NULL GROUP BY business_id) r
  ON f.business_id = r.business_id
