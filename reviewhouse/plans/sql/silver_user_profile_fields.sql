SELECT user_id, name, review_count, member_since, friends, useful, funny, cool, fans, elite, average_stars
FROM silver_user
