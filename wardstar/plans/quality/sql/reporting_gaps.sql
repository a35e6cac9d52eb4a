-- A gap opens on an uncovered day after a period, and closes before the next period starts.
-- uses: hospital_facts
WITH periods AS (
    SELECT DISTINCT provider_id, measure_id, period_start, period_end
    FROM hospital_facts WHERE measure_id IS NOT NULL AND period_start <= period_end
)
SELECT provider_id, measure_id, gap_start, min(period_start) - 1 AS gap_end,
       (min(period_start) - gap_start)::INT AS gap_days
FROM (SELECT DISTINCT provider_id, measure_id, period_end + 1 AS gap_start FROM periods)
JOIN periods USING (provider_id, measure_id)
WHERE period_end >= gap_start
GROUP BY provider_id, measure_id, gap_start
HAVING min(period_start) > gap_start
