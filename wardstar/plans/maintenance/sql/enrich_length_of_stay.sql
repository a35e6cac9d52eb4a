-- uses: latest_stays, hospital_facts
SELECT encounter_key, provider_id, measure_id, period_start,
       hospital_facts.avg_los_days AS old_los_days, los_days AS avg_los_days
FROM hospital_facts JOIN latest_stays USING (provider_id, measure_id, period_start)
WHERE hospital_facts.avg_los_days IS DISTINCT FROM los_days
