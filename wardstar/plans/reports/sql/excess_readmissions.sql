-- uses: hospital_facts
WITH rated AS (
    SELECT provider_id, sample_size, readmission_rate,
           sum(readmission_rate * sample_size) OVER peers / sum(sample_size) OVER peers AS usual
    FROM hospital_facts
    WHERE measure_id IS NOT NULL AND sample_size > 0 AND readmission_rate BETWEEN 0 AND 1
    WINDOW peers AS (PARTITION BY measure_id)
), hospitals AS (
    SELECT provider_id, sum(sample_size)::BIGINT AS total_cases,
           sum(sample_size * readmission_rate) AS observed, sum(sample_size * usual) AS expected,
           (observed - expected) / nullif(sqrt(sum(sample_size * usual * (1 - usual))), 0) AS z
    FROM rated GROUP BY provider_id
)
SELECT * EXCLUDE (z), round(z::DECIMAL(38, 9), 3)::DOUBLE AS z_score,
       CASE WHEN z_score > 3 THEN 'worse' WHEN z_score < -3 THEN 'better' ELSE 'usual' END
           AS standing
FROM hospitals
