SELECT review_yearmonth, count(review_id) AS review_count FROM fact_review GROUP BY review_yearmonth
