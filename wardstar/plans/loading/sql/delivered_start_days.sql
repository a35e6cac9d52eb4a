-- uses: typed_results
SELECT strftime(opens, '%Y%m%d')::INT AS date_key, opens AS full_date,
       year(opens)::INT AS year, quarter(opens)::INT AS quarter, month(opens)::INT AS month,
       monthname(opens) AS month_name, week(opens)::INT AS week,
       dayofweek(opens)::INT + 1 AS day_of_week, strftime(opens, '%a') AS day_name,
       isodow(opens) >= 6 AS is_weekend,
       (year(opens) + month(opens) // 10)::INT AS fiscal_year,
       (quarter(opens) % 4 + 1)::INT AS fiscal_quarter,
       result_count
FROM (SELECT period_start AS opens, count(*) AS result_count FROM typed_results GROUP BY ALL)
WHERE opens IS NOT NULL
