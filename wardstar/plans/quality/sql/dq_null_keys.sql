SELECT 1 AS check_no, 'Null hospital_key check' AS label, '==' AS comparison,
       0::BIGINT AS threshold, count(*) - count(hospital_key) AS observed,
       if(observed = 0, 'passed', 'failed') AS status
FROM fact_encounters
