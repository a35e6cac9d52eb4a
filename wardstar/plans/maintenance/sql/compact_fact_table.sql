SELECT year(period_start)::INT AS year, count(*) AS fact_count,
       min(period_start) AS first_start, max(period_start) AS last_start
FROM fact_encounters
GROUP BY ALL
