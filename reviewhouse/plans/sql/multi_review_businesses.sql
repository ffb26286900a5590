SELECT business_id, count(*) AS n FROM fact_review GROUP BY business_id HAVING count(*) > 1
