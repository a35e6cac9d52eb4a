-- All columns but encounter_key, whose values are free.
-- uses: typed_results, suggest_id_repairs, load_fact_encounters
SELECT sent.provider_id AS delivered_provider_id, sent.measure_id AS delivered_measure_id,
       hospital_key, diagnosis_key,
       strftime(coalesce(period_start, DATE '2025-12-31'), '%Y%m%d')::INT AS date_key,
       score, sample_size, if(category = 'Readmission', score / 100, NULL) AS readmission_rate,
       NULL::DOUBLE AS avg_los_days, if(m.measure_name ILIKE '%cauti%', score, NULL) AS cauti_index,
       sample_size AS encounter_volume, period_start, period_end,
       TIMESTAMP '2025-12-31 06:00:00' AS loaded_at
FROM typed_results AS sent
LEFT JOIN suggest_id_repairs p ON p.column_name = 'provider_id' AND p.delivered_id = sent.provider_id
LEFT JOIN suggest_id_repairs q ON q.column_name = 'measure_id' AND q.delivered_id = sent.measure_id
JOIN dim_hospital h ON h.provider_id = coalesce(p.stored_id, sent.provider_id)
JOIN dim_diagnosis m ON m.measure_id = coalesce(q.stored_id, sent.measure_id)
ANTI JOIN fact_encounters USING (hospital_key, diagnosis_key, period_start)
ANTI JOIN load_fact_encounters USING (hospital_key, diagnosis_key, period_start)
WHERE score IS NOT NULL AND coalesce(p.stored_id, q.stored_id) IS NOT NULL
