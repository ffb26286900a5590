, dated AS (SELECT business_id, stars, date_trunc('month', review_date) AS m FROM fact_review),
spans AS (
  SELECT d.business_id, f.stars, min(d.m) AS first_m FROM dated d JOIN fact_business_data f USING (business_id)
  WHERE f.stars IS NOT NULL GROUP BY ALL
),
months AS (
  SELECT business_id, stars, unnest(generate_series(first_m + INTERVAL 3 MONTH, (SELECT max(m) FROM dated) - INTERVAL 3 MONTH, INTERVAL 1 MONTH)) AS m
  FROM spans
),
observed AS (
  SELECT o.business_id, o.m, o.stars AS listed, avg(d.stars) FILTER (d.m <= o.m) AS mean_stars,
         count(*) FILTER (d.m <= o.m AND d.m > o.m - INTERVAL 3 MONTH) AS b,
         count(*) FILTER (d.m > o.m AND d.m <= o.m + INTERVAL 3 MONTH) AS a
  FROM months o JOIN dated d USING (business_id) GROUP BY ALL
)
SELECT strftime(m, '%Y-%m') AS month, CASE WHEN mean_stars < listed THEN 'below' ELSE 'not_below' END AS drift_group,
       count(*) AS businesses, CAST(sum(b) AS BIGINT) AS reviews_before, CAST(sum(a) AS BIGINT) AS reviews_after,
       count(*) FILTER (a < b) AS losing_businesses, sum(a) / nullif(sum(b), 0) AS volume_ratio
FROM observed WHERE mean_stars IS NOT NULL GROUP BY 1, 2
