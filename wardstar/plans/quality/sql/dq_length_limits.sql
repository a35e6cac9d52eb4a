-- uses: raw_cells, length_limits
SELECT table_name, column_name, raw_value, max_length, length(raw_value)::INT AS actual_length,
       count(*) AS row_count
FROM raw_cells JOIN length_limits USING (column_name)
WHERE NOT is_marker AND length(raw_value) > max_length
GROUP BY ALL
