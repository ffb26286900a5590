SELECT n.category_name, r.review_yearmonth, count(*) AS reviews, m.month_reviews,
       count(*) / m.month_reviews AS share
FROM fact_review r
JOIN (SELECT DISTINCT b.business_id, c.category_name FROM bridge_business_category b
      JOIN dim_category c ON b.category_id = c.category_id) n ON r.business_id = n.business_id
JOIN (SELECT review_yearmonth, count(*) AS month_reviews FROM fact_review GROUP BY review_yearmonth) m
  ON r.review_yearmonth = m.review_yearmonth
GROUP BY n.category_name, r.review_yearmonth, m.month_reviews
