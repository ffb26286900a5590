SELECT business_id, listing_rows, versions, names, min_stars, max_stars, min_review_count, max_review_count
FROM (
  SELECT business_id, count(*) AS listing_rows,
         count(DISTINCT struct_pack(name := name, city := city, state := state, stars := stars,
                                    review_count := review_count, is_open := is_open)) AS versions,
         count(DISTINCT name) AS names, min(stars) AS min_stars, max(stars) AS max_stars,
         min(review_count) AS min_review_count, max(review_count) AS max_review_count
  FROM business_listings WHERE business_id IS NOT NULL GROUP BY business_id
) WHERE versions >= 2
