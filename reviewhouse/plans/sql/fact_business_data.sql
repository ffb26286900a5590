SELECT * FROM fact_business_data
