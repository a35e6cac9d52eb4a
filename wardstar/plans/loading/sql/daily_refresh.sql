-- uses: refreshed_facts, refreshed_measures, calendar_days
WITH star AS (
    SELECT hospital_name, state, region, hospital_type, measure_id, measure_name, category,
           year, quarter, month
    FROM refreshed_facts JOIN refreshed_hospitals USING (provider_id)
    JOIN calendar_days USING (date_key) LEFT JOIN refreshed_measures USING (measure_id)
), loads(object_name, rows_affected, row_count, check_no, minimum) AS (
    SELECT 'dim_hospital', count(*) FILTER (is_affected), count(*), 1, 100 FROM refreshed_hospitals
    UNION ALL
    SELECT 'dim_diagnosis', count(*) FILTER (is_affected), count(*), 2, 10 FROM refreshed_measures
    UNION ALL
    SELECT 'fact_encounters', count(*), count(*) + (SELECT count(*) FROM fact_encounters), 3, 500
    FROM refreshed_facts WHERE is_new
), failures AS (
    SELECT check_no FROM loads WHERE row_count < minimum
    UNION SELECT 4 FROM fact_encounters WHERE hospital_key IS NULL
)
SELECT object_name, rows_affected, row_count FROM loads
UNION ALL SELECT 'hospital_general', count(*), count(*) FROM page_hospitals
UNION ALL SELECT 'complications_deaths', count(*), count(*) FROM page_results
UNION ALL SELECT 'dq_gate', 0, coalesce(min(check_no) - 1, 4) FROM failures
UNION ALL
SELECT 'vw_readmission_rate', 0, count(DISTINCT (hospital_name, state, region, year, month))
FROM star WHERE category = 'Readmission'
UNION ALL
SELECT 'vw_cauti_index', 0, count(DISTINCT (hospital_name, state, region, year, month))
FROM star WHERE category = 'Infection'
UNION ALL
SELECT 'vw_avg_los', 0,
       count(DISTINCT (hospital_name, state, hospital_type, measure_name, year, quarter))
FROM star WHERE measure_id IS NOT NULL
UNION ALL
SELECT 'vw_encounter_volume', 0,
       count(DISTINCT (hospital_name, state, region, hospital_type, year, month))
FROM star
