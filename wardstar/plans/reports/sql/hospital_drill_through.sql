-- uses: dated_facts
WITH used AS (
    SELECT * FROM dated_facts WHERE measure_id IS NOT NULL
), busiest AS (
    SELECT provider_id FROM used
    GROUP BY region, provider_id
    QUALIFY 1 = row_number() OVER (
        PARTITION BY region ORDER BY sum(encounter_volume) DESC NULLS LAST, provider_id)
)
SELECT region, provider_id, hospital_name, measure_id, measure_name, year, month,
       count(*) AS fact_count, sum(encounter_volume)::BIGINT AS total_encounters,
       avg(score) AS avg_score
FROM used SEMI JOIN busiest USING (provider_id)
GROUP BY ALL
