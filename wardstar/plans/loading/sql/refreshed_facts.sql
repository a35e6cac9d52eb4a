-- The facts of known hospitals after a daily run on the landed pages.
-- uses: refreshed_hospitals, page_results, hospital_facts
SELECT provider_id, measure_id, date_key, period_start, sample_size, encounter_volume,
       false AS is_new
FROM hospital_facts
UNION ALL
SELECT provider_id, measure_id,
       strftime(coalesce(period_start, DATE '2025-12-31'), '%Y%m%d')::INT,
       period_start, TRY_CAST(round("sample") AS BIGINT) AS cases, cases, true
FROM page_results AS sent
SEMI JOIN refreshed_hospitals USING (provider_id)
ANTI JOIN hospital_facts AS kept
    ON kept.provider_id = sent.provider_id AND kept.measure_id = sent.measure_id
   AND kept.period_start IS NOT DISTINCT FROM sent.period_start
WHERE score IS NOT NULL AND measure_id IS NOT NULL
