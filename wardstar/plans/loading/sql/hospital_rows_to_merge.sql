-- uses: identified_hospital_records, state_regions
SELECT * EXCLUDE (fetched_at, region), coalesce(region, 'West') AS region, true AS is_active,
       TIMESTAMP '2025-12-31 06:00:00' AS created_at, created_at AS updated_at
FROM identified_hospital_records LEFT JOIN state_regions USING (state)
QUALIFY 1 = row_number() OVER (
    PARTITION BY provider_id
    ORDER BY fetched_at DESC, hospital_name, address, city, state, zip_code, county_name,
             hospital_type, hospital_ownership)
