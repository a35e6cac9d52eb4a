-- uses: keyed_results
SELECT *
FROM keyed_results ANTI JOIN fact_encounters USING (hospital_key, diagnosis_key, period_start)
