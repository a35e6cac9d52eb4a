-- uses: dated_facts
SELECT region, year, avg(rate) AS avg_readmission_rate, count(*) AS name_count
FROM (SELECT region, year, hospital_name, avg(readmission_rate) AS rate
      FROM dated_facts WHERE readmission_rate IS NOT NULL GROUP BY ALL)
GROUP BY ALL
