-- The facts of known hospitals. measure_id is null where the measure is unknown.
SELECT fact_encounters.*,
       provider_id, hospital_name, state, region, hospital_type,
       measure_id, measure_name, category
FROM fact_encounters
JOIN dim_hospital USING (hospital_key)
LEFT JOIN dim_diagnosis USING (diagnosis_key)
