, linked AS (
  SELECT DISTINCT b.business_id, b.category_id
  FROM bridge_business_category b JOIN dim_category c ON b.category_id = c.category_id WHERE c.category_name <> ''
),
places AS (
  SELECT DISTINCT business_id, radians(latitude) AS lat, radians(longitude) AS lon
  FROM bronze_business WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
rivals AS (
  SELECT DISTINCT a.business_id, b.business_id AS competitor_id
  FROM linked a JOIN linked b ON a.category_id = b.category_id AND a.business_id <> b.business_id
),
ranked AS (
  SELECT r.business_id, r.competitor_id,
         min(2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((q.lat - p.lat) / 2), 2) + cos(p.lat) * cos(q.lat) * pow(sin((q.lon - p.lon) / 2), 2))))) AS distance_km
  FROM rivals r JOIN places p ON r.business_id = p.business_id JOIN places q ON r.competitor_id = q.business_id
  GROUP BY r.business_id, r.competitor_id
  QUALIFY row_number() OVER (PARTITION BY r.business_id ORDER BY distance_km, r.competitor_id) = 1
)
SELECT r.business_id, r.competitor_id, r.distance_km, f.stars, g.stars AS competitor_stars
FROM ranked r
LEFT JOIN fact_business_data f ON r.business_id = f.business_id
LEFT JOIN fact_business_data g ON r.competitor_id = g.business_id
