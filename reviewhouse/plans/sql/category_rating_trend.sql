SELECT n.category_name, r.review_year, count(*) AS reviews, count(DISTINCT r.business_id) AS businesses, avg(r.stars) AS avg_stars
FROM fact_review r JOIN (SELECT DISTINCT b.business_id, c.category_name FROM bridge_business_category b JOIN dim_category c ON b.category_id = c.category_id) n ON r.business_id = n.business_id
GROUP BY 1, 2
