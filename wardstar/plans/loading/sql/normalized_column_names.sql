SELECT provider_id AS "PROVIDER_ID", hospital_name AS "HOSPITAL_NAME", address AS "ADDRESS",
       city AS "CITY", state AS "STATE", zip_code AS "ZIP_CODE", county_name AS "COUNTY_NAME",
       phone_number AS "PHONE_NUMBER", hospital_type AS "HOSPITAL_TYPE",
       hospital_ownership AS "HOSPITAL_OWNERSHIP", fetched_at AS "FETCHED_AT"
FROM hospital_general
