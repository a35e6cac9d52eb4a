-- The usable length-of-stay report that counts for each result.
SELECT DISTINCT ON (provider_id, measure_id, period_start) *
FROM los_reports
WHERE isfinite(los_days) AND los_days > 0
ORDER BY reported_at DESC, los_days DESC
