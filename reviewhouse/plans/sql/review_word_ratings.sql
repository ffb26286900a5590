, rated AS (
  SELECT n.category_name, r.stars, list_distinct(regexp_extract_all(lower(r.review_text), '\p{L}[\p{L}\p{M}]*')) AS words
  FROM fact_review r
  JOIN (SELECT DISTINCT b.business_id, c.category_name FROM bridge_business_category b JOIN dim_category c USING (category_id)) n USING (business_id)
  WHERE r.stars IS NOT NULL AND r.review_text IS NOT NULL
),
means AS (SELECT category_name, avg(stars) AS category_avg_stars FROM rated GROUP BY 1)
SELECT category_name, word, count(*) AS reviews, avg(stars) AS avg_stars, any_value(category_avg_stars) AS category_avg_stars
FROM (SELECT category_name, stars, unnest(words) AS word FROM rated) JOIN means USING (category_name)
GROUP BY 1, 2
