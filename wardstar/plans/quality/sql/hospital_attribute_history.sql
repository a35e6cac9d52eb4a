-- uses: identified_hospital_records
WITH daily AS (
    SELECT DISTINCT ON (provider_id, valid_from)
           provider_id, fetched_at::DATE AS valid_from,
           struct_pack(hospital_name, address, city, state, zip_code, county_name,
                       hospital_type, hospital_ownership) AS description
    FROM identified_hospital_records
    ORDER BY fetched_at DESC, description
), versions AS (
    SELECT * FROM daily
    QUALIFY description
        IS DISTINCT FROM lag(description) OVER (PARTITION BY provider_id ORDER BY valid_from)
)
SELECT provider_id, (row_number() OVER in_turn)::INT AS version_no, valid_from,
       lead(valid_from) OVER in_turn AS valid_until, description.*
FROM versions
WINDOW in_turn AS (PARTITION BY provider_id ORDER BY valid_from)
