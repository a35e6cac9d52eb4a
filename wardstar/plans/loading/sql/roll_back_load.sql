-- The star after all delivered days were loaded in turn and 2025-12-27 was undone.
-- uses: identified_hospital_records, typed_results, hospital_facts, state_regions
WITH daily AS (
    SELECT DISTINCT ON (provider_id, day) provider_id AS id, fetched_at::DATE AS day,
           [hospital_name, state, coalesce(region, 'West'), hospital_type, hospital_ownership] AS shown
    FROM identified_hospital_records LEFT JOIN state_regions USING (state)
    ORDER BY fetched_at DESC, hospital_name, address, city, state, zip_code, county_name,
             hospital_type, hospital_ownership
), versions(table_name, id, day, shown, stored_facts) AS (
    SELECT 'dim_hospital', id, day, shown, 0 FROM daily
    UNION ALL
    SELECT 'dim_hospital', provider_id, DATE '0001-01-01',
           [hospital_name, state, region, hospital_type, hospital_ownership],
           (SELECT count(*) FROM fact_encounters f WHERE f.hospital_key = h.hospital_key)
    FROM dim_hospital h
    UNION ALL
    SELECT 'dim_diagnosis', measure_id, fetched_at::DATE, [min(measure_name)], 0
    FROM typed_results WHERE measure_id IS NOT NULL GROUP BY 2, 3
    UNION ALL
    SELECT 'dim_diagnosis', measure_id, DATE '0001-01-01', [measure_name],
           (SELECT count(*) FROM fact_encounters f WHERE f.diagnosis_key = m.diagnosis_key)
    FROM dim_diagnosis m
), new_facts AS (
    SELECT provider_id, measure_id, fetched_at::DATE AS loaded_on
    FROM typed_results AS sent
    ANTI JOIN hospital_facts AS kept
        ON kept.provider_id = sent.provider_id AND kept.measure_id = sent.measure_id
       AND kept.period_start IS NOT DISTINCT FROM sent.period_start
    SEMI JOIN versions
        ON table_name = 'dim_hospital' AND id = sent.provider_id AND day <= fetched_at::DATE
    WHERE score IS NOT NULL AND measure_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY provider_id, measure_id, period_start ORDER BY loaded_on) = 1
), tallies AS (
    SELECT table_name, id, count(*) FILTER (loaded_on = DATE '2025-12-27') AS undone,
           count(*) FILTER (loaded_on <> DATE '2025-12-27') AS others
    FROM (SELECT unnest(['dim_hospital', 'dim_diagnosis']) AS table_name,
                 unnest([provider_id, measure_id]) AS id, loaded_on FROM new_facts)
    GROUP BY ALL
), lives AS (
    SELECT table_name, id, min(day) AS first_day, max(day) AS last_day,
           list(shown ORDER BY day) AS history, coalesce(max(undone), 0) AS facts_removed,
           (sum(stored_facts) + coalesce(max(others), 0))::BIGINT AS facts_left
    FROM versions LEFT JOIN tallies USING (table_name, id) GROUP BY ALL
), judged AS (
    SELECT *,
           CASE WHEN first_day = DATE '2025-12-27'
                THEN if(last_day > first_day OR facts_left > 0, 'retained', 'removed')
                WHEN last_day = DATE '2025-12-27' AND table_name = 'dim_hospital' THEN 'restored'
                ELSE 'untouched' END AS outcome,
           CASE WHEN outcome = 'removed' THEN NULL
                WHEN outcome = 'restored' THEN history[-2]
                WHEN table_name = 'dim_hospital' THEN history[-1] ELSE history[1] END AS shown
    FROM lives
)
SELECT table_name, id AS natural_id, outcome, shown[1] AS name, shown[2] AS state,
       shown[3] AS region, shown[4] AS hospital_type, shown[5] AS hospital_ownership,
       facts_removed, facts_left
FROM judged
