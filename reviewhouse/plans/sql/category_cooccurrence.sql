SELECT a.category_name AS category_a, b.category_name AS category_b, count(DISTINCT a.business_id) AS businesses
FROM (SELECT DISTINCT b.business_id, c.category_name FROM bridge_business_category b JOIN dim_category c ON b.category_id = c.category_id) a JOIN (SELECT DISTINCT b.business_id, c.category_name FROM bridge_business_category b JOIN dim_category c ON b.category_id = c.category_id) b ON a.business_id = b.business_id AND a.category_name < b.category_name
GROUP BY 1, 2
