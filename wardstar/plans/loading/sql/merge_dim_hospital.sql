-- All columns but hospital_key, whose new values are free.
-- uses: hospital_rows_to_merge
SELECT * EXCLUDE (hospital_key)
FROM dim_hospital ANTI JOIN hospital_rows_to_merge USING (provider_id)
UNION ALL BY NAME
SELECT * FROM hospital_rows_to_merge ANTI JOIN dim_hospital USING (provider_id)
UNION ALL BY NAME
SELECT provider_id, sent.hospital_name, sent.state, sent.region, sent.hospital_type,
       sent.hospital_ownership, sent.updated_at,
       kept.address, kept.city, kept.zip_code, kept.county_name, kept.is_active, kept.created_at
FROM dim_hospital AS kept JOIN hospital_rows_to_merge AS sent USING (provider_id)
