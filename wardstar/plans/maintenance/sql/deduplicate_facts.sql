SELECT encounter_key, hospital_key, diagnosis_key, period_start,
       first_value(encounter_key) OVER (
           PARTITION BY hospital_key, diagnosis_key, period_start, period_end, score, sample_size
           ORDER BY loaded_at, encounter_key) AS kept_key
FROM fact_encounters
QUALIFY kept_key <> encounter_key
