, firsts AS (
  SELECT business_id, min(review_date) AS d FROM fact_review
  WHERE user_id IN (SELECT user_id FROM fact_user_metrics WHERE is_elite) GROUP BY business_id
)
SELECT business_id, d AS first_elite_date,
       count(*) FILTER (review_date BETWEEN d - 90 AND d - 1) AS reviews_before,
       count(*) FILTER (review_date BETWEEN d + 1 AND d + 90) AS reviews_after,
       avg(stars) FILTER (review_date BETWEEN d - 90 AND d - 1) AS avg_stars_before,
       avg(stars) FILTER (review_date BETWEEN d + 1 AND d + 90) AS avg_stars_after,
       d - 90 >= (SELECT min(review_date) FROM fact_review) AND d + 90 <= (SELECT max(review_date) FROM fact_review) AS windows_complete
FROM fact_review JOIN firsts USING (business_id) GROUP BY business_id, d
