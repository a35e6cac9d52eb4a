WITH delays AS (
    SELECT category, year(period_end)::INT AS year, (loaded_at::DATE - period_end)::INT AS delay
    FROM fact_encounters JOIN dim_diagnosis USING (diagnosis_key)
    WHERE period_end IS NOT NULL
)
SELECT category, year, count(*) AS fact_count, quantile_disc(delay, 0.5) AS p50_days,
       quantile_disc(delay, 0.9) AS p90_days, max(delay) AS max_days
FROM delays
GROUP BY ALL
