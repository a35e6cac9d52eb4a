-- uses: vw_readmission_rate, vw_avg_los, vw_cauti_index, vw_encounter_volume
SELECT 'vw_readmission_rate' AS view_name, count(*) AS row_count,
       sum(total_cases)::BIGINT AS case_total, avg(avg_readmission_rate) AS kpi_mean
FROM vw_readmission_rate
UNION ALL
SELECT 'vw_avg_los', count(*), sum(total_cases)::BIGINT, avg(avg_length_of_stay) FROM vw_avg_los
UNION ALL
SELECT 'vw_cauti_index', count(*), sum(total_patient_days)::BIGINT, avg(avg_cauti_index)
FROM vw_cauti_index
UNION ALL
SELECT 'vw_encounter_volume', count(*), sum(total_cases)::BIGINT, avg(avg_quality_score)
FROM vw_encounter_volume
