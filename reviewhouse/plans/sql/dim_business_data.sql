SELECT * FROM dim_business_data
