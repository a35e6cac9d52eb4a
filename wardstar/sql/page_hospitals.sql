-- The cleaned records of the hospital pages.
-- uses: page_records
SELECT fields['PROVIDER_ID'] AS provider_id, fields['HOSPITAL_NAME'] AS hospital_name,
       fields['ADDRESS'] AS address, fields['CITY'] AS city, fields['STATE'] AS state,
       fields['ZIP_CODE'] AS zip_code, fields['COUNTY_NAME'] AS county_name,
       fields['PHONE_NUMBER'] AS phone_number, fields['HOSPITAL_TYPE'] AS hospital_type,
       fields['HOSPITAL_OWNERSHIP'] AS hospital_ownership, fetched_at
FROM page_records
WHERE dataset = 'hospital_general'
