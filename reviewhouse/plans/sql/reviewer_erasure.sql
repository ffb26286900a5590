, requested AS (
  SELECT coalesce(list(DISTINCT user_id), []) AS ids FROM reviewer_profiles
  WHERE member_since LIKE '2021%' AND user_id IS NOT NULL
),
pieces AS (
  SELECT user_id, friends, ids, list_transform(string_split(friends, ','), lambda x: trim(x, ' ')) AS named
  FROM bronze_user, requested WHERE user_id IS NULL OR NOT list_contains(ids, user_id)
),
cleaned AS (SELECT *, list_filter(named, lambda x: NOT list_contains(ids, x)) AS kept FROM pieces)
SELECT user_id,
       CASE WHEN friends IS NULL OR len(kept) = len(named) THEN friends
            WHEN len(list_filter(kept, lambda x: x <> '')) = 0 THEN 'None'
            ELSE array_to_string(kept, ', ') END AS friends
FROM cleaned
