SELECT state, weekday,
       CAST(CASE WHEN list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], weekday) > 0
                 THEN list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], weekday) END AS BIGINT) AS weekday_number,
       count(*) AS listings,
       avg(CASE WHEN c > o THEN c - o ELSE c - o + 1440 END) / 60.0 AS avg_open_hours
FROM (
  SELECT state, weekday,
         CASE WHEN ok THEN CAST(regexp_extract(span, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$', 1) AS INT) * 60
                         + CAST(regexp_extract(span, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$', 2) AS INT) END AS o,
         CASE WHEN ok THEN CAST(regexp_extract(span, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$', 3) AS INT) * 60
                         + CAST(regexp_extract(span, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$', 4) AS INT) END AS c
  FROM (
    SELECT trim(upper(state), ' ') AS state, e.key AS weekday, e.value AS span,
           coalesce(regexp_full_match(e.value, '[0-9]{1,2}:[0-9]{1,2}-[0-9]{1,2}:[0-9]{1,2}'), false) AS ok
    FROM (SELECT state, unnest(map_entries(hours)) AS e FROM bronze_business WHERE hours IS NOT NULL)
  )
)
GROUP BY state, weekday
