SELECT city_name, count(DISTINCT city) AS variants, count(*) AS listings
FROM (
  SELECT city,
         regexp_replace(
           regexp_replace(lower(replace(city, 'İ', 'i̇')),
             '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
             '', 'g'),
           '[ \t\n\x{0B}\f\r]+', ' ', 'g') AS city_name
  FROM silver_business WHERE city IS NOT NULL
)
GROUP BY city_name HAVING count(DISTINCT city) >= 2
