-- Every landed page, with its document if the page is good.
SELECT * EXCLUDE (parsed),
       CASE WHEN http_status < 400
             AND json_type(parsed) = 'OBJECT'
             AND coalesce(json_type(parsed, '$.results'), 'NULL') IN ('NULL', 'ARRAY')
             AND list_has_all(['OBJECT'], json_type(parsed, '$.results[*]'))
            THEN parsed END AS document
FROM (SELECT * EXCLUDE (body), TRY_CAST(body AS JSON) AS parsed FROM source_pages)
