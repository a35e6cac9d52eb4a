-- The days that reports cover.
SELECT strftime(moment, '%Y%m%d')::INT AS date_key,
       moment::DATE AS full_date,
       year(moment)::INT AS year,
       quarter(moment)::INT AS quarter,
       month(moment)::INT AS month,
       monthname(moment) AS month_name,
       week(moment)::INT AS week,
       dayofweek(moment)::INT + 1 AS day_of_week,
       strftime(moment, '%a') AS day_name,
       isodow(moment) >= 6 AS is_weekend,
       (year(moment) + month(moment) // 10)::INT AS fiscal_year,
       (quarter(moment) % 4 + 1)::INT AS fiscal_quarter
FROM generate_series(DATE '2018-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS series(moment)
