, chosen AS (
  SELECT 'all' AS view_name, business_id FROM dim_business_data
  UNION SELECT 'good', business_id FROM dim_business_data
  UNION SELECT 'food', business_id FROM dim_business_data
  WHERE business_id IN (SELECT business_id FROM region_members WHERE region_name = 'Southeast')
    AND business_id IN (SELECT b.business_id FROM bridge_business_category b
                        JOIN dim_category c USING (category_id) WHERE c.category_name IN ('restaurants', 'food'))
), businesses AS (
  SELECT v.view_name, count(*) AS business_count,
         count(*) FILTER (WHERE f.stars >= 4) AS high, count(f.business_id) AS rated,
         avg(f.stars) AS avg_rating, CAST(sum(f.review_count) AS BIGINT) AS review_volume
  FROM chosen v LEFT JOIN fact_business_data f ON v.business_id = f.business_id GROUP BY v.view_name
), scope AS (
  SELECT 'all' AS view_name, user_id, stars, true AS counted, 4 AS threshold FROM fact_review
  UNION ALL SELECT 'good', user_id, stars, coalesce(stars IN (4, 5), false), 4 FROM fact_review WHERE review_year IN (2022, 2023)
  UNION ALL SELECT 'food', user_id, stars, true, 5 FROM fact_review
  WHERE business_id IN (SELECT business_id FROM chosen WHERE view_name = 'food')
), reviews AS (
  SELECT view_name, nullif(count(*) FILTER (WHERE counted), 0) AS review_count,
         nullif(count(DISTINCT user_id) FILTER (WHERE counted), 0) AS active_users,
         nullif(count(DISTINCT user_id) FILTER (WHERE stars >= threshold
                AND user_id IN (SELECT user_id FROM dim_user WHERE user_id IS NOT NULL)), 0) AS engaged_users
  FROM scope GROUP BY view_name
)
SELECT n.view_name, b.business_count, CAST(nullif(b.high, 0) AS DOUBLE) / nullif(b.rated, 0) AS high_rated_pct,
       b.avg_rating, b.review_volume,
       CAST(nullif(b.high, 0) AS DOUBLE) / nullif(b.rated, 0) * least(b.review_volume / 1000.0, 1) AS weighted_score,
       r.review_count, r.active_users, r.engaged_users
FROM (VALUES ('all'), ('good'), ('food')) n(view_name)
LEFT JOIN businesses b ON n.view_name = b.view_name LEFT JOIN reviews r ON n.view_name = r.view_name
