-- uses: hospital_facts
WITH RECURSIVE fit(step, provider_id, measure_id, score, factor) AS (
    SELECT 0, provider_id, measure_id, score, 1::DOUBLE
    FROM hospital_facts WHERE score > 0 AND measure_id IS NOT NULL
    UNION ALL
    SELECT step + 1, provider_id, measure_id, score,
           sum(score) OVER (PARTITION BY provider_id) / sum(level) OVER (PARTITION BY provider_id)
    FROM (SELECT *, sum(score) OVER peers / sum(factor) OVER peers AS level
          FROM fit WHERE step < 10 WINDOW peers AS (PARTITION BY measure_id))
)
SELECT provider_id, count(*) AS fact_count, avg(score) AS raw_score, min(factor) AS score_factor
FROM fit
WHERE step = 10
GROUP BY ALL
