-- uses: dated_facts
WITH seen AS (
    SELECT * FROM (SELECT DISTINCT * FROM user_regions) LEFT JOIN dated_facts USING (region)
    WHERE user_login IS NOT NULL
), names AS (
    SELECT user_login AS login, hospital_name, avg(readmission_rate) AS rate FROM seen GROUP BY ALL
)
SELECT user_login, count(DISTINCT hospital_key) AS hospital_count,
       (SELECT avg(rate) * 100 FROM names WHERE login = user_login) AS readmission_pct,
       avg(avg_los_days) AS avg_los, avg(cauti_index) AS avg_cauti,
       sum(encounter_volume)::BIGINT AS total_encounters
FROM seen
GROUP BY user_login
