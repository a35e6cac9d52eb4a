-- All columns but hospital_key, whose values are free.
-- uses: identified_hospital_records
SELECT DISTINCT provider_id
FROM identified_hospital_records ANTI JOIN dim_hospital USING (provider_id)
