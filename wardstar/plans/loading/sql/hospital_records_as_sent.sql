-- uses: page_records
SELECT page_id, record_no, fetched_at,
       sent['PROVIDER_ID'] AS provider_id, sent['HOSPITAL_NAME'] AS hospital_name,
       sent['ADDRESS'] AS address, sent['CITY'] AS city, sent['STATE'] AS state,
       sent['ZIP_CODE'] AS zip_code, sent['COUNTY_NAME'] AS county_name,
       sent['PHONE_NUMBER'] AS phone_number, sent['HOSPITAL_TYPE'] AS hospital_type,
       sent['HOSPITAL_OWNERSHIP'] AS hospital_ownership
FROM page_records
WHERE dataset = 'hospital_general'
