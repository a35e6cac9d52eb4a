WITH split AS (
    SELECT line_id, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS parts
    FROM quality_csv_lines
    WHERE line_no <> 1
), unquoted AS (
    SELECT line_id, [if(p LIKE '"%', replace(p[2:-2], '""', '"'), p) FOR p IN parts] AS texts,
           [nullif(nullif(nullif(t, ''), 'N/A'), 'Not Available') FOR t IN texts] AS c
    FROM split
    WHERE len(parts) = 17
)
SELECT line_id, c[1] AS provider_id, c[2] AS hospital_name, c[3] AS address, c[4] AS city,
       c[5] AS state, c[6] AS zip_code, c[7] AS county_name, c[8] AS phone_number,
       c[9] AS hospital_type, c[10] AS hospital_ownership, c[11] AS measure_id,
       c[12] AS measure_name,
       CASE WHEN regexp_full_match(c[13], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(c[13] AS DOUBLE))
            THEN TRY_CAST(c[13] AS DOUBLE) END AS score,
       CASE WHEN regexp_full_match(c[14], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(round(TRY_CAST(c[14] AS DOUBLE)) AS BIGINT) END AS "sample",
       c[15] AS footnote,
       CASE WHEN regexp_full_match(c[16], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             AND c[16] NOT LIKE '%0000'
            THEN try_strptime(c[16], '%m/%d/%Y')::DATE END AS start_date,
       CASE WHEN regexp_full_match(c[17], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             AND c[17] NOT LIKE '%0000'
            THEN try_strptime(c[17], '%m/%d/%Y')::DATE END AS end_date
FROM unquoted
