-- uses: dated_facts
SELECT hospital_name, state, hospital_type, measure_name, year, quarter,
       avg(avg_los_days) AS avg_length_of_stay, sum(sample_size)::BIGINT AS total_cases
FROM dated_facts
WHERE measure_id IS NOT NULL
GROUP BY ALL
