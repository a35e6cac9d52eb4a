-- uses: page_records
WITH page_counts AS (
    SELECT dataset, count(*) AS landed, count(*) - count(document) AS bad
    FROM judged_pages GROUP BY dataset
), record_counts AS (
    SELECT dataset, count(*) AS records, list_unique(flatten(list(DISTINCT names))) AS width,
           sum(list_count([fields[n] FOR n IN names IF n NOT IN ('SCORE', 'SAMPLE')])
               + len([n FOR n IN ['SCORE', 'SAMPLE']
                      IF isfinite(TRY_CAST(fields[n] AS DOUBLE))
                         AND regexp_full_match(fields[n], '[ 0-9.eE+-]+')])) AS filled
    FROM page_records GROUP BY dataset
)
SELECT upper(dataset) AS table_name,
       coalesce(landed, 0) AS page_count, coalesce(bad, 0) AS rejected_pages,
       coalesce(records, 0) AS row_count, coalesce(width, 0)::INT AS column_count,
       coalesce(filled, 0)::BIGINT AS filled_cells
FROM (VALUES ('hospital_general'), ('complications_deaths')) AS datasets(dataset)
LEFT JOIN page_counts USING (dataset)
LEFT JOIN record_counts USING (dataset)
