-- uses: hospitals_without_markers
SELECT * EXCLUDE (phone_number) FROM hospitals_without_markers WHERE provider_id IS NOT NULL
