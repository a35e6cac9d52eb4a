-- uses: dated_facts
WITH yearly AS (
    SELECT state, year, avg(readmission_rate) AS rate, sum(sample_size)::BIGINT AS total_cases
    FROM dated_facts WHERE category = 'Readmission' GROUP BY ALL
)
SELECT state, year, round(rate::DECIMAL(38, 9), 2)::DOUBLE AS avg_readmission_rate, total_cases,
       round(earlier::DECIMAL(38, 9), 2)::DOUBLE AS prev_year_rate,
       round((rate / nullif(earlier, 0) * 100 - 100)::DECIMAL(38, 9), 2)::DOUBLE AS yoy_change_pct
FROM (SELECT *, lag(rate) OVER (PARTITION BY state ORDER BY year) AS earlier FROM yearly)
