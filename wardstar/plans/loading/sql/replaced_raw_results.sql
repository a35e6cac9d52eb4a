-- uses: typed_results
SELECT provider_id, measure_id, measure_name, score, cases AS "sample", footnote,
       start_date, end_date, fetched_at
FROM typed_results
