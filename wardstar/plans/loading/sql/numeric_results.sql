-- uses: typed_results
SELECT delivered.provider_id, delivered.measure_id, delivered.measure_name,
       score, cases AS "sample",
       delivered.footnote, delivered.start_date, delivered.end_date, fetched_at
FROM typed_results
