SELECT * FROM state_lookup
