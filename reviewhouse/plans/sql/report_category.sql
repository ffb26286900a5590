SELECT *, CASE WHEN high_rated_pct IS NULL OR review_volume IS NULL THEN NULL
                WHEN review_volume >= 1000 THEN high_rated_pct
                ELSE high_rated_pct * (review_volume / 1000.0) END AS weighted_score FROM (SELECT m.category_name, count(*) AS business_count,
       CASE WHEN count(f.business_id) = 0 OR count(*) FILTER (WHERE f.stars >= 4) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE f.stars >= 4) AS DOUBLE) / count(f.business_id) END AS high_rated_pct,
       avg(f.stars) AS avg_rating, CAST(sum(f.review_count) AS BIGINT) AS review_volume,
       CAST(coalesce(sum(s.reviews), 0) AS BIGINT) AS review_count
FROM (SELECT DISTINCT b.business_id, c.category_name FROM bridge_business_category b JOIN dim_category c ON b.category_id = c.category_id) m
LEFT JOIN fact_business_data f ON m.business_id = f.business_id
LEFT JOIN (SELECT business_id, count(*) AS reviews FROM fact_review GROUP BY business_id) s ON m.business_id = s.business_id
GROUP BY m.category_name)
