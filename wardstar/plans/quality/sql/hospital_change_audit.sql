-- uses: hospital_rows_to_merge
WITH kept AS (
    SELECT provider_id, attribute, stored_value FROM dim_hospital
    UNPIVOT INCLUDE NULLS (stored_value FOR attribute IN (
        hospital_name, address, city, state, zip_code, county_name,
        hospital_type, hospital_ownership))
), sent AS (
    SELECT provider_id, attribute, delivered_value FROM hospital_rows_to_merge
    UNPIVOT INCLUDE NULLS (delivered_value FOR attribute IN (
        hospital_name, address, city, state, zip_code, county_name,
        hospital_type, hospital_ownership))
)
SELECT *, attribute = 'state' OR attribute LIKE 'hospital%' AS is_applied
FROM kept JOIN sent USING (provider_id, attribute)
WHERE stored_value IS DISTINCT FROM delivered_value
