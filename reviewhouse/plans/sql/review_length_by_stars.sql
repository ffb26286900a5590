SELECT stars, count(*) AS reviews, count(review_text) AS with_text,
       avg(length(review_text)) AS avg_chars, CAST(max(length(review_text)) AS BIGINT) AS max_chars
FROM fact_review GROUP BY stars
