-- uses: identified_hospital_records
SELECT DISTINCT * EXCLUDE (fetched_at) FROM identified_hospital_records
