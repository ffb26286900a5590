SELECT review_id, user_id, business_id, stars, review_date FROM fact_review
WHERE business_id IN (SELECT b.business_id FROM bridge_business_category b JOIN dim_category c ON b.category_id = c.category_id
                      WHERE c.category_name IN ('restaurants', 'bars'))
