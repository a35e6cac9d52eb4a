-- uses: loadable_results
SELECT provider_id, year(reached)::INT AS year, month(reached)::INT AS month,
       avg(score) AS rolling_index, count(*) AS result_count
FROM (SELECT *, period_start + to_months(unnest([0, 1, 2])) AS reached FROM loadable_results)
WHERE cauti_index IS NOT NULL AND year(period_start) >= 2018 AND year(reached) <= 2026
GROUP BY ALL
