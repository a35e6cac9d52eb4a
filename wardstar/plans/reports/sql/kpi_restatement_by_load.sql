-- uses: dated_facts
WITH loads AS (
    SELECT year, date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS facts_added
    FROM dated_facts GROUP BY ALL
)
SELECT year, load_month, facts_added, count(*) AS facts_known,
       sum(encounter_volume)::BIGINT AS total_encounters,
       avg(readmission_rate) AS avg_readmission_rate
FROM loads JOIN dated_facts USING (year)
WHERE loaded_at < load_month + INTERVAL 1 MONTH
GROUP BY ALL
