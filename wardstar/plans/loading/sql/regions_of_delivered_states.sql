-- uses: identified_hospital_records, state_regions
SELECT state, count(*) AS record_count, coalesce(region, 'West') AS region
FROM identified_hospital_records LEFT JOIN state_regions USING (state)
GROUP BY ALL
