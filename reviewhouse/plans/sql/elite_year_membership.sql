SELECT p.elite_year, count(DISTINCT p.user_id) AS users,
       CASE WHEN TRY_CAST(p.elite_year AS BIGINT) IS NULL THEN NULL
            ELSE CAST(coalesce(sum(c.n), 0) AS BIGINT) END AS reviews_that_year
FROM (SELECT DISTINCT user_id, trim(piece, ' ') AS elite_year
      FROM (SELECT user_id, unnest(string_split(elite, ',')) AS piece FROM silver_user WHERE user_id IS NOT NULL)
      WHERE trim(piece, ' ') <> '') p
LEFT JOIN (SELECT user_id, review_year, count(*) AS n FROM fact_review GROUP BY user_id, review_year) c
  ON p.user_id = c.user_id AND c.review_year = TRY_CAST(p.elite_year AS BIGINT)
GROUP BY p.elite_year
