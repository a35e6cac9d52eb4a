-- All columns but encounter_key, whose values are free.
-- uses: loadable_results
SELECT hospital_key, diagnosis_key, date_key, score, sample_size, readmission_rate,
       NULL::DOUBLE AS avg_los_days, cauti_index, sample_size AS encounter_volume,
       period_start, period_end, TIMESTAMP '2025-12-31 06:00:00' AS loaded_at
FROM loadable_results ANTI JOIN fact_encounters USING (hospital_key, diagnosis_key, period_start)
