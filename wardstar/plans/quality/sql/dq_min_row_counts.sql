WITH sizes(check_no, name, threshold, observed) AS (
    SELECT 1, 'dim_hospital', 100::BIGINT, count(*) FROM dim_hospital
    UNION ALL SELECT 2, 'dim_diagnosis', 10, count(*) FROM dim_diagnosis
    UNION ALL SELECT 3, 'fact_encounters', 500, count(*) FROM fact_encounters
)
SELECT check_no, name || ' row count' AS label, '>=' AS comparison, threshold, observed,
       if(observed >= threshold, 'passed', 'failed') AS status
FROM sizes
