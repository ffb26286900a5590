SELECT business_id, state, name, categories, city, stars, review_count
FROM business_listings WHERE review_count IS NOT NULL
