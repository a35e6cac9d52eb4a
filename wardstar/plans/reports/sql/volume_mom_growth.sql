-- uses: dated_facts
WITH monthly AS (
    SELECT region, year, month, month_name, sum(encounter_volume)::BIGINT AS own
    FROM dated_facts GROUP BY ALL
)
SELECT region, year, month, month_name, own AS total_encounters, earlier AS prev_month_encounters,
       round((own / nullif(earlier, 0) * 100 - 100)::DECIMAL(38, 9), 1)::DOUBLE AS mom_growth_pct
FROM (SELECT *, lag(own) OVER (PARTITION BY region ORDER BY year, month) AS earlier FROM monthly)
