-- uses: typed_csv_records, state_regions
WITH hospitals AS (
    SELECT provider_id, arg_max(coalesce(region, 'West'), line_id) AS region
    FROM typed_csv_records LEFT JOIN state_regions USING (state) GROUP BY ALL
), measures AS (
    SELECT measure_id, min(measure_name) AS name,
           CASE WHEN name ILIKE '%readmission%' THEN 'Readmission'
                WHEN regexp_matches(name, '(?i)infection|cauti|clabsi') THEN 'Infection'
                WHEN regexp_matches(name, '(?i)mortality|death') THEN 'Mortality'
                WHEN name ILIKE '%complication%' THEN 'Complication'
                ELSE 'Other' END AS category
    FROM typed_csv_records GROUP BY measure_id
)
SELECT region, category, coalesce(year(start_date), 2025)::INT AS year,
       count(DISTINCT provider_id) AS hospital_count, count(*) AS fact_count,
       sum("sample")::BIGINT AS total_encounters, avg(score) AS avg_score,
       avg(score / 100) FILTER (category = 'Readmission') AS avg_readmission_rate,
       avg(score) FILTER (name ILIKE '%cauti%') AS avg_cauti_index
FROM typed_csv_records JOIN hospitals USING (provider_id) JOIN measures USING (measure_id)
WHERE score IS NOT NULL AND year BETWEEN 2018 AND 2026
GROUP BY ALL
