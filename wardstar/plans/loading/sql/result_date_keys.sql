-- uses: typed_results
SELECT delivered.start_date AS start_date_text,
       coalesce(strftime(period_start, '%Y%m%d')::INT, 20251231) AS date_key
FROM typed_results
