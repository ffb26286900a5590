SELECT m.region_name, CAST(sum(f.review_count) AS BIGINT) AS review_volume
FROM (SELECT DISTINCT business_id, region_name FROM region_members) m
LEFT JOIN fact_business_data f ON m.business_id = f.business_id GROUP BY m.region_name
