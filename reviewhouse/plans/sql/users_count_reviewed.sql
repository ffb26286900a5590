SELECT review_year, count(DISTINCT user_id) AS reviewers FROM fact_review GROUP BY review_year
