-- uses: dated_facts
WITH names AS (
    SELECT region, shown.year, shown.month, hospital_name,
           avg(readmission_rate) FILTER (fact.year = shown.year) AS to_date,
           avg(readmission_rate) FILTER (fact.year < shown.year) AS year_before
    FROM (SELECT DISTINCT year, month FROM calendar_days) AS shown
    JOIN dated_facts AS fact
      ON (fact.year = shown.year AND fact.month <= shown.month)
      OR (fact.year = shown.year - 1 AND fact.month = shown.month)
    WHERE readmission_rate IS NOT NULL
    GROUP BY ALL
)
SELECT region, year, month, avg(to_date) AS current_ytd, avg(year_before) AS prior_period,
       round((current_ytd / nullif(prior_period, 0) - 1)::DECIMAL(38, 9), 6)::DOUBLE AS change_ratio
FROM names
GROUP BY region, year, month
