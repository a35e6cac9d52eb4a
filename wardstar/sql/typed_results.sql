-- The delivered results, cleaned and parsed, each with its row as delivered.
SELECT nullif(nullif(nullif(COLUMNS('_id$|_name$|_date$|footnote'), ''), 'N/A'), 'Not Available'),
       CASE WHEN regexp_full_match(score, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(score AS DOUBLE))
            THEN TRY_CAST(score AS DOUBLE) END AS score,
       CASE WHEN regexp_full_match(sent."sample",
                                   ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(sent."sample" AS DOUBLE))
            THEN TRY_CAST(sent."sample" AS DOUBLE) END AS cases,
       TRY_CAST(round(cases) AS BIGINT) AS sample_size,
       CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             AND start_date NOT LIKE '%0000'
            THEN try_strptime(start_date, '%m/%d/%Y')::DATE END AS period_start,
       CASE WHEN regexp_full_match(end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             AND end_date NOT LIKE '%0000'
            THEN try_strptime(end_date, '%m/%d/%Y')::DATE END AS period_end,
       fetched_at,
       sent AS delivered
FROM complications_deaths AS sent
