-- uses: typed_results
SELECT measure_id, measure_name, count(*) AS result_count,
       CASE WHEN measure_name ILIKE '%readmission%' THEN 'Readmission'
            WHEN regexp_matches(measure_name, '(?i)infection|cauti|clabsi') THEN 'Infection'
            WHEN regexp_matches(measure_name, '(?i)mortality|death') THEN 'Mortality'
            WHEN measure_name ILIKE '%complication%' THEN 'Complication'
            ELSE 'Other' END AS category,
       NULL::VARCHAR AS sub_category
FROM typed_results
WHERE measure_id IS NOT NULL
GROUP BY measure_id, measure_name
