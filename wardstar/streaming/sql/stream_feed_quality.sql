-- uses: typed_results
SELECT date_trunc('hour', fetched_at) AS window_start, count(*) AS row_count,
       count(*) - count(provider_id) AS null_provider,
       count(provider_id) - count(hospital_key) AS unknown_provider,
       count(*) - count(score) AS no_score,
       count(*) - count(period_start) AS no_start_date
FROM typed_results LEFT JOIN dim_hospital USING (provider_id)
GROUP BY ALL
