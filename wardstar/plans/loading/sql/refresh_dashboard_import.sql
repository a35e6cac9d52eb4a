-- uses: refreshed_facts, refreshed_measures, dated_facts
WITH star AS (
    SELECT false AS is_after, hospital_name, state, region, hospital_type, measure_id, measure_name,
           category, year::VARCHAR AS year, quarter::VARCHAR AS quarter, month_name, sample_size
    FROM dated_facts
    UNION ALL
    SELECT true, hospital_name, state, region, hospital_type, measure_id, measure_name,
           category, year::VARCHAR, quarter::VARCHAR, month_name, sample_size
    FROM refreshed_facts JOIN refreshed_hospitals USING (provider_id)
    JOIN calendar_days USING (date_key) LEFT JOIN refreshed_measures USING (measure_id)
), parts(dataset, is_after, key, cases) AS (
    SELECT if(category = 'Readmission', 'vw_readmission_rate', 'vw_cauti_index'), is_after,
           [hospital_name, state, region, year, month_name], sample_size
    FROM star WHERE category IN ('Readmission', 'Infection')
    UNION ALL
    SELECT 'vw_avg_los', is_after,
           [hospital_name, state, hospital_type, measure_name, year, quarter], sample_size
    FROM star WHERE measure_id IS NOT NULL
    UNION ALL
    SELECT 'vw_encounter_volume', is_after,
           [hospital_name, state, region, hospital_type, year, month_name], sample_size
    FROM star
    UNION ALL SELECT 'dim_hospital', false, [provider_id], NULL FROM dim_hospital
    UNION ALL SELECT 'dim_hospital', true, [provider_id], NULL FROM refreshed_hospitals
    UNION ALL SELECT 'dim_date', unnest([false, true]), [date_key::VARCHAR], NULL FROM calendar_days
), published AS (
    SELECT dataset, key, bool_or(NOT is_after) AS was_there, bool_or(is_after) AS is_there,
           sum(cases) FILTER (NOT is_after) AS earlier, sum(cases) FILTER (is_after) AS later
    FROM parts GROUP BY ALL
)
SELECT dataset, count(*) FILTER (was_there) AS rows_before, count(*) FILTER (is_there) AS rows_after,
       count(*) FILTER (NOT was_there) AS keys_added, count(*) FILTER (NOT is_there) AS keys_dropped,
       sum(earlier)::BIGINT AS cases_before, sum(later)::BIGINT AS cases_after
FROM (SELECT unnest(['dim_hospital', 'dim_date', 'vw_readmission_rate', 'vw_avg_los',
                     'vw_cauti_index', 'vw_encounter_volume']) AS dataset)
LEFT JOIN published USING (dataset)
GROUP BY dataset
