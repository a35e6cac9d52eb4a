-- All columns but diagnosis_key, whose new values are free.
-- uses: measure_rows_to_merge
SELECT * EXCLUDE (diagnosis_key) FROM dim_diagnosis
UNION ALL BY NAME
SELECT * FROM measure_rows_to_merge ANTI JOIN dim_diagnosis USING (measure_id)
