-- uses: dated_facts
SELECT provider_id, hospital_name,
       avg(readmission_rate) FILTER (year = 2018) AS y2018,
       avg(readmission_rate) FILTER (year = 2019) AS y2019,
       avg(readmission_rate) FILTER (year = 2020) AS y2020,
       avg(readmission_rate) FILTER (year = 2021) AS y2021,
       avg(readmission_rate) FILTER (year = 2022) AS y2022,
       avg(readmission_rate) FILTER (year = 2023) AS y2023,
       avg(readmission_rate) FILTER (year = 2024) AS y2024,
       avg(readmission_rate) FILTER (year = 2025) AS y2025,
       avg(readmission_rate) FILTER (year = 2026) AS y2026,
       avg(readmission_rate) AS all_years
FROM dated_facts
WHERE readmission_rate IS NOT NULL
GROUP BY ALL
