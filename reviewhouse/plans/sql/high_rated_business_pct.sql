SELECT p.state, CASE WHEN count(f.business_id) = 0 OR count(*) FILTER (WHERE f.stars >= 4) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE f.stars >= 4) AS DOUBLE) / count(f.business_id) END AS high_rated_pct
FROM (SELECT DISTINCT state, business_id FROM dim_business_data) p
LEFT JOIN fact_business_data f ON p.business_id = f.business_id GROUP BY p.state
