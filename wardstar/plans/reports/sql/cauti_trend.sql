-- uses: cauti_windows
SELECT year, month, avg(cauti_index) FILTER (is_own) AS monthly_index,
       avg(cauti_index) AS rolling_index
FROM cauti_windows
GROUP BY ALL
