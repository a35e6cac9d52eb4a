-- The records of the good pages. sent maps normalized names to texts; fields has markers as nulls.
-- uses: judged_pages
SELECT *,
       [upper(translate(name, ' -', '__')) FOR name IN json_keys(record)] AS names,
       json_extract_string(record, '$.*') AS texts,
       map(names, texts) AS sent,
       map(names, [nullif(nullif(nullif(x, ''), 'N/A'), 'Not Available') FOR x IN texts]) AS fields
FROM (
    SELECT page_id, dataset, fetched_at,
           generate_subscripts(json_extract(document, '$.results[*]'), 1)::INT AS record_no,
           unnest(json_extract(document, '$.results[*]')) AS record
    FROM judged_pages
)
