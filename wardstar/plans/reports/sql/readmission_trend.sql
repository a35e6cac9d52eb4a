-- uses: dated_facts
WITH yearly AS (
    SELECT year, avg(rate) AS rate
    FROM (SELECT year, hospital_name, avg(readmission_rate) AS rate
          FROM dated_facts WHERE readmission_rate IS NOT NULL GROUP BY ALL)
    GROUP BY year
)
SELECT own.year, own.rate AS avg_readmission_rate, earlier.rate AS prior_year_rate,
       round((own.rate / nullif(earlier.rate, 0) - 1)::DECIMAL(38, 9), 6)::DOUBLE AS change_ratio
FROM yearly AS own LEFT JOIN yearly AS earlier ON earlier.year = own.year - 1
