-- uses: dated_facts
SELECT hospital_name, state, region, hospital_type, year, month, month_name, quarter,
       sum(encounter_volume)::BIGINT AS total_encounters,
       sum(sample_size)::BIGINT AS total_cases,
       avg(score) AS avg_quality_score
FROM dated_facts
GROUP BY ALL
