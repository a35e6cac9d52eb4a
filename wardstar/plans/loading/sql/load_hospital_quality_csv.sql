-- uses: typed_csv_records
SELECT * EXCLUDE (line_id), TIMESTAMP '2025-12-31 06:00:00' AS loaded_at FROM typed_csv_records
