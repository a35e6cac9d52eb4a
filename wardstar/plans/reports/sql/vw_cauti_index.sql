-- uses: dated_facts
SELECT hospital_name, state, region, year, month_name,
       avg(cauti_index) AS avg_cauti_index, sum(sample_size)::BIGINT AS total_patient_days
FROM dated_facts
WHERE category = 'Infection'
GROUP BY ALL
