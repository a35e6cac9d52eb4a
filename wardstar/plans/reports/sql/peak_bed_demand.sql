-- uses: hospital_facts, calendar_days
WITH days AS (
    SELECT provider_id, year, full_date,
           sum(encounter_volume * avg_los_days / (period_end - period_start + 1)) AS beds,
           max(beds) OVER (PARTITION BY provider_id, year) AS peak
    FROM hospital_facts JOIN calendar_days ON full_date BETWEEN period_start AND period_end
    WHERE encounter_volume > 0 AND avg_los_days > 0
    GROUP BY provider_id, year, full_date
)
SELECT provider_id, year, count(*)::INT AS covered_days, sum(beds) AS bed_days,
       avg(beds) AS avg_beds, max(beds) AS peak_beds,
       min(full_date) FILTER (beds >= 0.999999 * peak) AS peak_day
FROM days GROUP BY ALL
