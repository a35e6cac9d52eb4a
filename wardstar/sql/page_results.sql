-- The cleaned records of the result pages.
-- uses: page_records
SELECT page_id, record_no, fetched_at,
       fields['PROVIDER_ID'] AS provider_id,
       fields['MEASURE_ID'] AS measure_id,
       fields['MEASURE_NAME'] AS measure_name,
       CASE WHEN regexp_full_match(points, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(points AS DOUBLE))
            THEN TRY_CAST(points AS DOUBLE) END AS score,
       CASE WHEN regexp_full_match(cases, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(cases AS DOUBLE))
            THEN TRY_CAST(cases AS DOUBLE) END AS "sample",
       fields['FOOTNOTE'] AS footnote,
       fields['START_DATE'] AS start_date,
       fields['END_DATE'] AS end_date,
       CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             AND start_date NOT LIKE '%0000'
            THEN try_strptime(start_date, '%m/%d/%Y')::DATE END AS period_start
FROM (SELECT *, fields['SCORE'] AS points, fields['SAMPLE'] AS cases FROM page_records)
WHERE dataset = 'complications_deaths'
