-- uses: hospital_facts
SELECT provider_id, hospital_name, state, region,
       round(avg(score)::DECIMAL(38, 9), 2)::DOUBLE AS composite_score,
       sum(encounter_volume)::BIGINT AS total_encounters,
       round(avg(readmission_rate)::DECIMAL(38, 9), 2)::DOUBLE AS avg_readmission,
       round(avg(avg_los_days)::DECIMAL(38, 9), 1)::DOUBLE AS avg_los,
       round(avg(cauti_index)::DECIMAL(38, 9), 3)::DOUBLE AS avg_cauti
FROM hospital_facts
GROUP BY ALL
