-- What one computation over all facts gives.
-- uses: dated_facts
SELECT provider_id, year, quarter, count(*) AS fact_count,
       sum(encounter_volume)::BIGINT AS total_encounters, avg(score) AS avg_quality_score
FROM dated_facts
GROUP BY ALL
