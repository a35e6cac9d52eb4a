-- The columns that don't depend on which row of a key arrives first.
-- uses: loadable_results
SELECT DISTINCT hospital_key, diagnosis_key, period_start, date_key
FROM loadable_results AS sent
ANTI JOIN fact_encounters AS kept
    ON kept.hospital_key = sent.hospital_key AND kept.diagnosis_key = sent.diagnosis_key
   AND kept.period_start IS NOT DISTINCT FROM sent.period_start
