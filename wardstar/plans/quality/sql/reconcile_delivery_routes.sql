-- uses: page_results, typed_csv_records, typed_results, hospital_facts
WITH scores AS (
    SELECT 'json' AS route, provider_id, measure_id, period_start, score FROM page_results
    UNION ALL SELECT 'csv', provider_id, measure_id, start_date, score FROM typed_csv_records
    UNION ALL SELECT 'feed', provider_id, measure_id, period_start, score FROM typed_results
    UNION ALL SELECT 'stored', provider_id, measure_id, period_start, score FROM hospital_facts
)
SELECT provider_id, measure_id, period_start,
       count(*) FILTER (route = 'json') AS json_rows, count(*) FILTER (route = 'csv') AS csv_rows,
       count(*) FILTER (route = 'feed') AS feed_rows,
       count(*) FILTER (route = 'stored') AS stored_rows,
       count(DISTINCT score) AS score_count, min(score) AS lowest_score, max(score) AS highest_score,
       score_count - count(DISTINCT score) FILTER (route = 'stored') AS unstored_scores
FROM scores
WHERE COLUMNS(*) IS NOT NULL
GROUP BY provider_id, measure_id, period_start
HAVING count(DISTINCT route) > 1 AND score_count > 1
