-- uses: dated_facts
SELECT hospital_name, state, region, year, month_name, quarter,
       avg(readmission_rate) AS avg_readmission_rate,
       sum(sample_size)::BIGINT AS total_cases,
       count(DISTINCT hospital_key) AS hospital_count
FROM dated_facts
WHERE category = 'Readmission'
GROUP BY ALL
