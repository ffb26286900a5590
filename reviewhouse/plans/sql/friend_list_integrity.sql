SELECT l.user_id, count(*) AS friends,
       count(*) FILTER (WHERE l.friend_id NOT IN (SELECT user_id FROM reviewer_profiles WHERE user_id IS NOT NULL)) AS unknown_friends,
       bool_or(l.friend_id = l.user_id) AS self_listed
FROM (SELECT DISTINCT user_id, trim(piece, ' ') AS friend_id
      FROM (SELECT user_id, unnest(string_split(friends, ',')) AS piece FROM reviewer_profiles WHERE user_id IS NOT NULL)
      WHERE trim(piece, ' ') NOT IN ('', 'None')) l
GROUP BY l.user_id
