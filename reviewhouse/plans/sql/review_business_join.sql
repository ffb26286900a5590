SELECT r.review_id, r.business_id, b.name, b.city, b.state, r.stars, r.useful, r.review_date
FROM fact_review r JOIN dim_business_data b ON r.business_id = b.business_id
