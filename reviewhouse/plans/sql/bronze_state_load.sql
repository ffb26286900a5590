SELECT * FROM bronze_state
