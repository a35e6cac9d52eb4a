-- uses: raw_cells, typed_results
WITH readable AS (
    UNPIVOT (SELECT count(score) AS score, count(cases) AS "sample",
                    count(period_start) AS start_date, count(period_end) AS end_date
             FROM typed_results)
    ON COLUMNS(*) INTO NAME column_name VALUE parsed
)
SELECT table_name, column_name, count(*) AS row_count,
       count(*) - count(raw_value) AS null_count,
       count(*) FILTER (is_marker) AS marker_count,
       count(DISTINCT raw_value) FILTER (NOT is_marker) AS distinct_count,
       count(*) FILTER (raw_value LIKE ' %' OR raw_value LIKE '% ') AS padded_count,
       count(*) FILTER (NOT is_marker) - min(parsed) AS unreadable_count
FROM raw_cells LEFT JOIN readable USING (column_name)
GROUP BY ALL
