-- uses: hospital_facts
WITH standardized AS (
    SELECT provider_id, category, measure_id,
           50 + 10 * (score - avg(score) OVER peers) / stddev_pop(score) OVER peers AS points
    FROM hospital_facts
    WHERE score IS NOT NULL AND measure_id IS NOT NULL
    WINDOW peers AS (PARTITION BY measure_id)
    QUALIFY min(score) OVER peers < max(score) OVER peers
)
SELECT provider_id, category, count(*) AS measure_count, avg(points) AS standard_score
FROM (SELECT provider_id, category, measure_id, avg(points) AS points
      FROM standardized GROUP BY ALL)
GROUP BY ALL
