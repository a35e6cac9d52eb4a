-- uses: dated_facts
SELECT encounter_key, provider_id, hospital_name, state, region, hospital_type, measure_id,
       category, full_date, year, fiscal_year, score, sample_size, readmission_rate, avg_los_days,
       cauti_index, encounter_volume
FROM dated_facts
WHERE measure_id IS NOT NULL
