-- uses: dq_min_row_counts, dq_null_keys
WITH checks AS (
    SELECT * FROM dq_min_row_counts UNION ALL SELECT * REPLACE (4 AS check_no) FROM dq_null_keys
), first_failure AS (
    SELECT min(check_no) AS stopped_at FROM checks WHERE status = 'failed'
)
SELECT checks.* REPLACE (if(check_no > stopped_at, NULL, observed) AS observed,
                         if(check_no > stopped_at, 'skipped', status) AS status)
FROM checks, first_failure
