-- uses: dated_facts
WITH cells AS (
    SELECT (rolled_up,
            if(rolled_up & 4 = 0, region, NULL),
            if(rolled_up & 2 = 0, hospital_type, NULL),
            if(rolled_up & 1 = 0, year, NULL)) AS cell,
           dated_facts.*
    FROM dated_facts, range(8) AS subsets(rolled_up)
), rates AS (
    SELECT cell, avg(rate) * 100 AS readmission_pct
    FROM (SELECT cell, hospital_name, avg(readmission_rate) AS rate FROM cells GROUP BY ALL)
    GROUP BY cell
)
SELECT cell[1]::INT AS rolled_up, cell[2] AS region, cell[3] AS hospital_type, cell[4] AS year,
       count(DISTINCT hospital_key) AS hospital_count, readmission_pct,
       avg(avg_los_days) AS avg_los, avg(cauti_index) AS avg_cauti,
       sum(encounter_volume)::BIGINT AS total_encounters
FROM cells JOIN rates USING (cell)
GROUP BY cell, readmission_pct
