-- The measures after a daily run on the landed pages.
-- uses: page_results
SELECT measure_id, measure_name, category, false AS is_affected FROM dim_diagnosis
UNION ALL
SELECT measure_id, min(measure_name) AS name,
       CASE WHEN name ILIKE '%readmission%' THEN 'Readmission'
            WHEN regexp_matches(name, '(?i)infection|cauti|clabsi') THEN 'Infection'
            WHEN regexp_matches(name, '(?i)mortality|death') THEN 'Mortality'
            WHEN name ILIKE '%complication%' THEN 'Complication'
            ELSE 'Other' END,
       true
FROM page_results ANTI JOIN dim_diagnosis USING (measure_id)
WHERE measure_id IS NOT NULL
GROUP BY measure_id
