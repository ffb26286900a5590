SELECT state, count(*) AS listings, count(DISTINCT business_id) AS businesses FROM silver_business
WHERE state IS NULL OR state NOT IN (SELECT state FROM dim_state_mapping)
GROUP BY state
