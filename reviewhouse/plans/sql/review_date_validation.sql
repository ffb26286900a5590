SELECT review_id, date, CASE WHEN date IS NULL THEN 'missing' ELSE 'malformed' END AS reason,
       coalesce(date > '2020-01-01', false) AS passes_cutoff
FROM review_posts
WHERE date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
   OR try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NULL
