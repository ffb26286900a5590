SELECT * FROM bronze_business
