-- uses: typed_results, latest_stays
SELECT DISTINCT ON (provider_id, measure_id, period_start)
       provider_id, measure_id, period_start, score, fetched_at,
       los_days AS avg_los_days, reported_at
FROM typed_results JOIN latest_stays USING (provider_id, measure_id, period_start)
WHERE score IS NOT NULL
ORDER BY fetched_at DESC, score DESC
