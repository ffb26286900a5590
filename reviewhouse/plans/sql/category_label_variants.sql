SELECT category_name, count(DISTINCT category) AS variants, count(*) AS occurrences
FROM category_elements WHERE category IS NOT NULL GROUP BY category_name HAVING count(DISTINCT category) >= 2
