SELECT 'total' AS level, NULL AS region_name, NULL AS state, NULL AS city,
       count(*) AS business_count, avg(f.stars) AS avg_rating, CAST(sum(f.review_count) AS BIGINT) AS review_volume,
       CASE WHEN count(f.business_id) = 0 OR count(*) FILTER (WHERE f.stars >= 4) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE f.stars >= 4) AS DOUBLE) / count(f.business_id) END AS high_rated_pct
FROM (SELECT DISTINCT  business_id FROM region_members) m
LEFT JOIN fact_business_data f ON m.business_id = f.business_id

UNION ALL
SELECT 'region' AS level, m.region_name AS region_name, NULL AS state, NULL AS city,
       count(*) AS business_count, avg(f.stars) AS avg_rating, CAST(sum(f.review_count) AS BIGINT) AS review_volume,
       CASE WHEN count(f.business_id) = 0 OR count(*) FILTER (WHERE f.stars >= 4) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE f.stars >= 4) AS DOUBLE) / count(f.business_id) END AS high_rated_pct
FROM (SELECT DISTINCT region_name, business_id FROM region_members) m
LEFT JOIN fact_business_data f ON m.business_id = f.business_id
GROUP BY m.region_name
UNION ALL
SELECT 'state' AS level, m.region_name AS region_name, m.state AS state, NULL AS city,
       count(*) AS business_count, avg(f.stars) AS avg_rating, CAST(sum(f.review_count) AS BIGINT) AS review_volume,
       CASE WHEN count(f.business_id) = 0 OR count(*) FILTER (WHERE f.stars >= 4) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE f.stars >= 4) AS DOUBLE) / count(f.business_id) END AS high_rated_pct
FROM (SELECT DISTINCT region_name, state, business_id FROM region_members) m
LEFT JOIN fact_business_data f ON m.business_id = f.business_id
GROUP BY m.region_name, m.state
UNION ALL
SELECT 'city' AS level, m.region_name AS region_name, m.state AS state, m.city AS city,
       count(*) AS business_count, avg(f.stars) AS avg_rating, CAST(sum(f.review_count) AS BIGINT) AS review_volume,
       CASE WHEN count(f.business_id) = 0 OR count(*) FILTER (WHERE f.stars >= 4) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE f.stars >= 4) AS DOUBLE) / count(f.business_id) END AS high_rated_pct
FROM (SELECT DISTINCT region_name, state, city, business_id FROM region_members) m
LEFT JOIN fact_business_data f ON m.business_id = f.business_id
GROUP BY m.region_name, m.state, m.city
