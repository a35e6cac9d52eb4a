-- uses: hospital_rows_to_merge, measure_rows_to_merge, hospital_facts
WITH steps(step_no, table_name, rows_inserted, rows_updated, rows_before) AS (
    SELECT 1, 'dim_hospital', count(*) - count(hospital_key), count(hospital_key),
           (SELECT count(*) FROM dim_hospital)
    FROM hospital_rows_to_merge LEFT JOIN dim_hospital USING (provider_id)
    UNION ALL
    SELECT 2, 'dim_diagnosis', count(*), 0, (SELECT count(*) FROM dim_diagnosis)
    FROM measure_rows_to_merge ANTI JOIN dim_diagnosis USING (measure_id)
    UNION ALL
    SELECT 3, 'fact_encounters', count(*), 0, (SELECT count(*) FROM fact_encounters)
    FROM typed_results ANTI JOIN hospital_facts USING (provider_id, measure_id, period_start)
    WHERE score IS NOT NULL AND measure_id IS NOT NULL
      AND provider_id IN (SELECT provider_id FROM dim_hospital
                          UNION SELECT provider_id FROM hospital_rows_to_merge)
)
SELECT * EXCLUDE (rows_before), rows_before + rows_inserted AS rows_after FROM steps
