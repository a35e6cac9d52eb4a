-- The scored results of stored hospitals and measures, with what a fact derives from them.
-- uses: typed_results
SELECT typed_results.*, hospital_key, diagnosis_key, region, category,
       strftime(coalesce(period_start, DATE '2025-12-31'), '%Y%m%d')::INT AS date_key,
       if(category = 'Readmission', score / 100, NULL) AS readmission_rate,
       if(dim_diagnosis.measure_name ILIKE '%cauti%', score, NULL) AS cauti_index
FROM typed_results JOIN dim_hospital USING (provider_id) JOIN dim_diagnosis USING (measure_id)
WHERE score IS NOT NULL
