SELECT * FROM business_performance_summary
