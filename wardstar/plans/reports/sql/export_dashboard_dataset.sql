-- uses: vw_readmission_rate, vw_cauti_index, vw_encounter_volume
WITH exported(region, dataset, cases) AS (
    SELECT region, 'vw_readmission_rate', total_cases FROM vw_readmission_rate
    UNION ALL SELECT region, 'vw_cauti_index', total_patient_days FROM vw_cauti_index
    UNION ALL SELECT region, 'vw_encounter_volume', total_cases FROM vw_encounter_volume
    UNION ALL SELECT region, 'dim_hospital', NULL FROM dim_hospital
    UNION ALL
    SELECT region, 'dim_date', NULL FROM (SELECT DISTINCT region FROM dim_hospital), calendar_days
    UNION ALL
    SELECT region, 'vw_avg_los', sum(sample_size) FROM dated_facts WHERE measure_id IS NOT NULL
    GROUP BY region, hospital_name, state, hospital_type, measure_name, year, quarter
), folders AS (
    SELECT DISTINCT region,
           unnest(['dim_hospital', 'dim_date', 'vw_readmission_rate', 'vw_avg_los',
                   'vw_cauti_index', 'vw_encounter_volume']) AS dataset
    FROM dim_hospital WHERE region IS NOT NULL
)
SELECT region, dataset, count(exported.dataset) AS row_count, sum(cases)::BIGINT AS case_total
FROM folders LEFT JOIN exported USING (region, dataset)
GROUP BY ALL
