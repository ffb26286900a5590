SELECT m.region_name, avg(f.stars) AS avg_rating
FROM (SELECT DISTINCT business_id, region_name FROM region_members) m
LEFT JOIN fact_business_data f ON m.business_id = f.business_id GROUP BY m.region_name
