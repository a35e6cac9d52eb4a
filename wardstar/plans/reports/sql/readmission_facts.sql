SELECT fact_encounters.*
FROM fact_encounters JOIN dim_diagnosis USING (diagnosis_key)
WHERE category = 'Readmission'
