-- uses: load_fact_encounters, calendar_days
WITH star AS (
    SELECT * FROM (FROM fact_encounters UNION ALL BY NAME FROM load_fact_encounters)
    JOIN dim_hospital USING (hospital_key) JOIN calendar_days USING (date_key)
    LEFT JOIN dim_diagnosis USING (diagnosis_key)
), figures AS (
    SELECT state, year, avg(readmission_rate) AS rate FROM star WHERE category = 'Readmission'
    GROUP BY hospital_name, state, region, year, month
    UNION ALL BY NAME
    SELECT state, year, avg(avg_los_days) AS stay FROM star WHERE measure_id IS NOT NULL
    GROUP BY hospital_name, state, hospital_type, measure_name, year, quarter
    UNION ALL BY NAME
    SELECT state, year, avg(cauti_index) AS cauti FROM star WHERE category = 'Infection'
    GROUP BY hospital_name, state, region, year, month
    UNION ALL BY NAME
    SELECT state, year, sum(encounter_volume) AS encounters FROM star
    GROUP BY hospital_name, state, region, hospital_type, year, month
)
SELECT state, year, avg(rate) AS readmission_rate, avg(stay) AS length_of_stay,
       avg(cauti) AS cauti_index, sum(encounters)::BIGINT AS total_encounters, count(*) AS view_rows
FROM figures GROUP BY ALL
