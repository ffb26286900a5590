SELECT * FROM dim_state_mapping
