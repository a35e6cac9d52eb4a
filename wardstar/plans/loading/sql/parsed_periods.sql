-- uses: typed_results
SELECT delivered.start_date AS start_date_text, delivered.end_date AS end_date_text,
       period_start, period_end
FROM typed_results
