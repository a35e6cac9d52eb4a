-- What one uninterrupted run gives.
-- uses: refreshed_facts
SELECT provider_id, hospital_name, region,
       count(is_new) AS fact_count,
       count(*) FILTER (is_new) AS new_facts,
       count(is_new) - count(period_start) AS undated_facts,
       sum(encounter_volume)::BIGINT AS total_encounters
FROM refreshed_hospitals LEFT JOIN refreshed_facts USING (provider_id)
GROUP BY ALL
