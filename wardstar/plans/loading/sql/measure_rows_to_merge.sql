-- Each delivered measure under its smallest name.
-- uses: categories_of_delivered_measures
SELECT DISTINCT ON (measure_id) * EXCLUDE (result_count),
       TIMESTAMP '2025-12-31 06:00:00' AS created_at
FROM categories_of_delivered_measures
ORDER BY measure_name NULLS LAST
