SELECT * FROM bronze_review
