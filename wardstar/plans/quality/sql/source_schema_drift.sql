-- uses: page_records
SELECT dataset, field_name, upper(translate(field_name, ' -', '__')) AS normalized_name,
       CASE dataset
           WHEN 'hospital_general' THEN normalized_name IN (
               'PROVIDER_ID', 'HOSPITAL_NAME', 'ADDRESS', 'CITY', 'STATE', 'ZIP_CODE',
               'COUNTY_NAME', 'PHONE_NUMBER', 'HOSPITAL_TYPE', 'HOSPITAL_OWNERSHIP')
           WHEN 'complications_deaths' THEN normalized_name IN (
               'PROVIDER_ID', 'MEASURE_ID', 'MEASURE_NAME', 'SCORE', 'SAMPLE', 'FOOTNOTE',
               'START_DATE', 'END_DATE')
           ELSE false END AS is_expected,
       count(*) AS record_count, count(DISTINCT page_id) AS page_count,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT page_id, dataset, fetched_at, unnest(json_keys(record)) AS field_name
      FROM page_records)
GROUP BY dataset, field_name
