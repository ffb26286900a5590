SELECT * FROM distinct_categories
