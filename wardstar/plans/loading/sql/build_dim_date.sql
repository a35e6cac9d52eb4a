-- uses: calendar_days
SELECT calendar_days.*, count(encounter_key) AS fact_count
FROM calendar_days LEFT JOIN fact_encounters USING (date_key)
GROUP BY ALL
