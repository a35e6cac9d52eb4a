-- The hospitals after a daily run on the landed pages.
-- uses: page_hospitals, state_regions
WITH sent AS (
    SELECT DISTINCT ON (provider_id)
           provider_id, hospital_name, state, coalesce(region, 'West') AS region, hospital_type
    FROM page_hospitals LEFT JOIN state_regions USING (state)
    WHERE provider_id IS NOT NULL
    ORDER BY fetched_at DESC, hospital_name, address, city, state, zip_code, county_name,
             hospital_type, hospital_ownership
)
SELECT *, true AS is_affected FROM sent
UNION ALL
SELECT provider_id, hospital_name, state, region, hospital_type, false
FROM dim_hospital ANTI JOIN sent USING (provider_id)
