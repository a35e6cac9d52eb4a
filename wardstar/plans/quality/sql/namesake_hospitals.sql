SELECT hospital_name, count(DISTINCT hospital_key) AS provider_count,
       count(DISTINCT state) AS state_count, avg(readmission_rate) AS merged_rate,
       min(own_rate) AS lowest_rate, max(own_rate) AS highest_rate
FROM (SELECT *, avg(readmission_rate) OVER (PARTITION BY hospital_key) AS own_rate
      FROM dim_hospital LEFT JOIN fact_encounters USING (hospital_key))
GROUP BY hospital_name
HAVING provider_count > 1
