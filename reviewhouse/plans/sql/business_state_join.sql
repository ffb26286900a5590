SELECT b.business_id, b.name, b.city, b.state, s.state_name, s.region_name
FROM dim_business_data b LEFT JOIN dim_state_mapping s ON b.state = s.state
