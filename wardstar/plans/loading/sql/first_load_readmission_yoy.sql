-- uses: hospital_rows_to_merge, measure_rows_to_merge
WITH yearly AS (
    SELECT state, coalesce(year(period_start), 2025)::INT AS year,
           avg(score / 100) AS rate, sum(sample_size)::BIGINT AS total_cases
    FROM typed_results
    JOIN hospital_rows_to_merge USING (provider_id) JOIN measure_rows_to_merge USING (measure_id)
    WHERE score IS NOT NULL AND category = 'Readmission' AND year BETWEEN 2018 AND 2026
    GROUP BY ALL
)
SELECT state, year, round(rate::DECIMAL(38, 9), 2)::DOUBLE AS avg_readmission_rate, total_cases,
       round(earlier::DECIMAL(38, 9), 2)::DOUBLE AS prev_year_rate,
       round((rate / nullif(earlier, 0) * 100 - 100)::DECIMAL(38, 9), 2)::DOUBLE AS yoy_change_pct
FROM (SELECT *, lag(rate) OVER (PARTITION BY state ORDER BY year) AS earlier FROM yearly)
