SELECT business_id,
       count(*) FILTER (WHERE stars = 1.0) AS stars_1, count(*) FILTER (WHERE stars = 2.0) AS stars_2,
       count(*) FILTER (WHERE stars = 3.0) AS stars_3, count(*) FILTER (WHERE stars = 4.0) AS stars_4,
       count(*) FILTER (WHERE stars = 5.0) AS stars_5, count(*) AS total
FROM fact_review GROUP BY business_id
