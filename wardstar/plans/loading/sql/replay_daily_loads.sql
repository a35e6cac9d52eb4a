-- uses: identified_hospital_records, typed_results, hospital_facts
WITH days AS (
    SELECT fetched_at::DATE AS load_date FROM hospital_general
    UNION SELECT fetched_at::DATE FROM complications_deaths
), new_providers AS (
    SELECT provider_id, min(fetched_at)::DATE AS since
    FROM identified_hospital_records ANTI JOIN dim_hospital USING (provider_id) GROUP BY ALL
), new_measures AS (
    SELECT measure_id, min(fetched_at)::DATE AS since
    FROM typed_results ANTI JOIN dim_diagnosis USING (measure_id)
    WHERE measure_id IS NOT NULL GROUP BY ALL
), new_facts AS (
    SELECT fetched_at::DATE AS loaded_on
    FROM typed_results AS sent LEFT JOIN new_providers USING (provider_id)
    ANTI JOIN hospital_facts AS kept
        ON kept.provider_id = sent.provider_id AND kept.measure_id = sent.measure_id
       AND kept.period_start IS NOT DISTINCT FROM sent.period_start
    WHERE score IS NOT NULL AND measure_id IS NOT NULL
      AND (since <= loaded_on OR provider_id IN (SELECT provider_id FROM dim_hospital))
    QUALIFY rank() OVER (PARTITION BY provider_id, measure_id, period_start ORDER BY loaded_on) = 1
)
SELECT load_date,
       (SELECT count(*) FROM new_providers WHERE since = load_date) AS hospitals_inserted,
       (SELECT count(DISTINCT provider_id)
        FROM identified_hospital_records LEFT JOIN new_providers USING (provider_id)
        WHERE fetched_at::DATE = load_date AND since IS DISTINCT FROM load_date
       ) AS hospitals_updated,
       (SELECT count(*) FROM new_measures WHERE since = load_date) AS measures_inserted,
       (SELECT count(*) FROM new_facts WHERE loaded_on = load_date) AS facts_inserted,
       (SELECT count(*) FROM new_facts WHERE loaded_on <= load_date)
           + (SELECT count(*) FROM fact_encounters) AS facts_after
FROM days
