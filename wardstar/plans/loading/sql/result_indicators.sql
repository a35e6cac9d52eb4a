-- uses: loadable_results
SELECT provider_id, measure_id, score, readmission_rate, cauti_index, NULL::DOUBLE AS avg_los_days
FROM loadable_results
