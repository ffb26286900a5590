SELECT CAST(isodow(review_ts) AS BIGINT) AS weekday, CAST(hour(review_ts) AS BIGINT) AS hour,
       count(*) AS reviews, avg(stars) AS avg_stars
FROM parsed_reviews GROUP BY 1, 2
