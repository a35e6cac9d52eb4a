-- uses: cauti_windows
SELECT state, year, month, avg(cauti_index) AS rolling_index, count(*) AS fact_count
FROM cauti_windows
GROUP BY ALL
