SELECT j.user_id, j.joined, f.first_review, CAST(date_diff('day', j.joined, f.first_review) AS BIGINT) AS lag_days
FROM (
  SELECT user_id, min(joined) AS joined
  FROM (
    SELECT user_id,
           CASE WHEN regexp_full_match(split_part(member_since, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(split_part(member_since, ' ', 1), '%Y-%m-%d') AS DATE) END AS joined
    FROM silver_user WHERE user_id IS NOT NULL
  )
  GROUP BY user_id HAVING min(joined) IS NOT NULL
) j
JOIN (SELECT user_id, min(review_date) AS first_review FROM fact_review GROUP BY user_id) f ON j.user_id = f.user_id
