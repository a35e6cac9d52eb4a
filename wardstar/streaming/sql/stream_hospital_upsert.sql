-- All columns but hospital_key, whose new values are free.
-- uses: identified_hospital_records, state_regions
WITH sent AS (
    SELECT DISTINCT ON (provider_id)
           provider_id, hospital_name, state, coalesce(region, 'West') AS region, hospital_type,
           hospital_ownership, fetched_at AS last_fetched_at
    FROM identified_hospital_records LEFT JOIN state_regions USING (state)
    ORDER BY fetched_at DESC, hospital_name, state, hospital_type, hospital_ownership
)
SELECT * FROM sent
UNION ALL
SELECT provider_id, hospital_name, state, region, hospital_type, hospital_ownership, NULL
FROM dim_hospital ANTI JOIN sent USING (provider_id)
