SELECT 'bronze' AS layer, 'business' AS entity, (SELECT count(*) FROM business_listings) AS rows_read, (SELECT count(*) FROM bronze_business) AS rows_kept
UNION ALL SELECT 'bronze', 'review', (SELECT count(*) FROM review_posts), (SELECT count(*) FROM bronze_review)
UNION ALL SELECT 'bronze', 'user', (SELECT count(*) FROM reviewer_profiles), (SELECT count(*) FROM bronze_user)
UNION ALL SELECT 'bronze', 'state', (SELECT count(*) FROM state_lookup), (SELECT count(*) FROM bronze_state)
UNION ALL SELECT 'silver', 'business', (SELECT count(*) FROM bronze_business), (SELECT count(*) FROM silver_business)
UNION ALL SELECT 'silver', 'review', (SELECT count(*) FROM bronze_review), (SELECT count(*) FROM silver_review)
UNION ALL SELECT 'silver', 'user', (SELECT count(*) FROM bronze_user), (SELECT count(*) FROM silver_user)
UNION ALL SELECT 'silver', 'state', (SELECT count(*) FROM bronze_state), (SELECT count(*) FROM silver_state)
