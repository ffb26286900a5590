SELECT 'dim_state_mapping' AS table_name, (SELECT count(*) FROM dim_state_mapping) AS row_count
UNION ALL SELECT 'dim_category', (SELECT count(*) FROM dim_category)
UNION ALL SELECT 'bridge_business_category', (SELECT count(*) FROM bridge_business_category)
UNION ALL SELECT 'dim_business_data', (SELECT count(*) FROM dim_business_data)
UNION ALL SELECT 'dim_user', (SELECT count(*) FROM dim_user)
UNION ALL SELECT 'fact_business_data', (SELECT count(*) FROM fact_business_data)
UNION ALL SELECT 'fact_user_metrics', (SELECT count(*) FROM fact_user_metrics)
UNION ALL SELECT 'fact_review', (SELECT count(*) FROM fact_review)
UNION ALL SELECT 'vw_business_performance_summary', (SELECT count(*) FROM business_performance_summary)
