-- uses: typed_results
WITH history AS (
    SELECT diagnosis_key, list(score ORDER BY score) AS scores
    FROM fact_encounters WHERE score IS NOT NULL GROUP BY ALL
), limits AS (
    SELECT diagnosis_key, scores[(len(scores) + 3) // 4] AS q1,
           scores[(3 * len(scores) + 3) // 4] AS q3,
           (q1 - 3 * (q3 - q1))::DECIMAL(38, 9)::DOUBLE AS lower_limit,
           (q3 + 3 * (q3 - q1))::DECIMAL(38, 9)::DOUBLE AS upper_limit
    FROM history WHERE q1 < q3
)
SELECT delivered.provider_id, measure_id, delivered.start_date, fetched_at, score,
       lower_limit, upper_limit,
       CASE WHEN score < 0 THEN 'negative'
            WHEN score > 100 AND category = 'Readmission' THEN 'over_100'
            WHEN score < lower_limit THEN 'too_low'
            WHEN score > upper_limit THEN 'too_high' END AS reason
FROM typed_results JOIN dim_diagnosis USING (measure_id) LEFT JOIN limits USING (diagnosis_key)
WHERE score <> 0 AND reason IS NOT NULL
