SELECT * FROM bronze_user
