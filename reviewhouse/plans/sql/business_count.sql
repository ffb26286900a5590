SELECT state, count(DISTINCT business_id) AS business_count FROM dim_business_data GROUP BY state
