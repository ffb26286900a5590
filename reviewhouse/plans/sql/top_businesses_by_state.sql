SELECT state, rank, business_id, name, city, total_reviews, avg_rating FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY total_reviews DESC, business_id ASC NULLS FIRST,
                                    name ASC NULLS FIRST, city ASC NULLS FIRST) AS BIGINT) AS rank
  FROM business_performance_summary) WHERE rank <= 10
