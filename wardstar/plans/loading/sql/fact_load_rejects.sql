-- uses: typed_results, hospital_facts
SELECT delivered.provider_id, delivered.measure_id, delivered.score, delivered.start_date,
       fetched_at,
       CASE WHEN r.provider_id IS NULL THEN 'no_provider_id'
            WHEN r.provider_id NOT IN (SELECT provider_id FROM dim_hospital) THEN 'unknown_provider'
            WHEN r.measure_id IS NULL THEN 'no_measure_id'
            WHEN r.measure_id NOT IN (SELECT measure_id FROM dim_diagnosis) THEN 'unknown_measure'
            WHEN r.score IS NULL THEN 'no_score'
            WHEN is_stored THEN 'already_loaded' END AS reason
FROM typed_results AS r
LEFT JOIN (SELECT DISTINCT provider_id, measure_id, period_start, true AS is_stored
           FROM hospital_facts) USING (provider_id, measure_id, period_start)
WHERE reason IS NOT NULL
