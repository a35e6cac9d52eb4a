SELECT state, count(DISTINCT hospital_key) AS hospital_count,
       count(DISTINCT measure_id) AS measure_count, count(encounter_key) AS fact_count,
       CASE WHEN hospital_count < 100 THEN 'hospitals'
            WHEN measure_count < 10 THEN 'measures'
            WHEN fact_count < 500 THEN 'facts' END AS first_failure,
       first_failure IS NULL AS passed
FROM dim_hospital
LEFT JOIN fact_encounters USING (hospital_key)
LEFT JOIN dim_diagnosis USING (diagnosis_key)
GROUP BY state
