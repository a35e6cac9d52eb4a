-- uses: dated_facts
WITH names AS (
    SELECT state AS place, hospital_name, avg(readmission_rate) AS rate
    FROM dated_facts GROUP BY ALL
)
SELECT state,
       (SELECT avg(rate) * 100 FROM names WHERE place IS NOT DISTINCT FROM state)
           AS readmission_pct,
       avg(avg_los_days) AS avg_los, avg(cauti_index) AS avg_cauti,
       sum(encounter_volume)::BIGINT AS total_encounters
FROM dated_facts
GROUP BY state
