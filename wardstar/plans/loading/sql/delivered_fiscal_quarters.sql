-- uses: typed_results
SELECT (year(period_start) + month(period_start) // 10)::INT AS fiscal_year,
       (quarter(period_start) % 4 + 1)::INT AS fiscal_quarter,
       count(*) AS result_count
FROM typed_results
GROUP BY ALL
