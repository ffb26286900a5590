SELECT * FROM bridge_business_category
