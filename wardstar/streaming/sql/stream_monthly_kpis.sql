-- uses: loadable_results
SELECT region, category, year(period_start)::INT AS year, month(period_start)::INT AS month,
       count(*) AS result_count, sum(sample_size)::BIGINT AS total_encounters,
       avg(score) AS avg_score, avg(readmission_rate) AS avg_readmission_rate
FROM (SELECT DISTINCT * FROM loadable_results)
WHERE year BETWEEN 2018 AND 2026
GROUP BY ALL
