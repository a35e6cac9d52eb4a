-- uses: hospital_facts, calendar_days
WITH months AS (
    SELECT year, month, min(full_date) AS opens, max(full_date) AS closes
    FROM calendar_days GROUP BY ALL
)
SELECT region, year, month,
       sum(encounter_volume / (period_end - period_start + 1)
           * (least(period_end, closes) - greatest(period_start, opens) + 1))
           AS prorated_encounters,
       count(*) AS fact_count
FROM hospital_facts JOIN months ON period_start <= closes AND period_end >= opens
WHERE encounter_volume IS NOT NULL AND period_start <= period_end
GROUP BY ALL
