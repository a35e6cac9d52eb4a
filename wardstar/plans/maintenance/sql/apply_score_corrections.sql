-- uses: loadable_results
WITH sent AS (
    SELECT DISTINCT ON (hospital_key, diagnosis_key, period_start) *
    FROM loadable_results ORDER BY fetched_at DESC, score DESC
)
SELECT encounter_key, provider_id, measure_id, period_start, kept.score AS old_score,
       sent.score, sent.readmission_rate, sent.cauti_index
FROM fact_encounters AS kept JOIN sent USING (hospital_key, diagnosis_key, period_start)
WHERE kept.score IS DISTINCT FROM sent.score
