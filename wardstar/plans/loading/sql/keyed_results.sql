-- uses: loadable_results
SELECT provider_id, measure_id, hospital_key, diagnosis_key, period_start, score
FROM loadable_results
