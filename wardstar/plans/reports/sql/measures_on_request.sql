-- uses: dated_facts
WITH asked AS (
    SELECT unnest(['region', 'state', 'provider_id']) AS grouped_by,
           unnest([region, state, provider_id]) AS group_value, *
    FROM dated_facts
), named AS (
    SELECT *, count(readmission_rate) OVER namesakes AS rates
    FROM asked WINDOW namesakes AS (PARTITION BY grouped_by, group_value, year, hospital_name)
), yearly AS (
    SELECT grouped_by, group_value, year,
           weighted_avg(readmission_rate, 1 / nullif(rates, 0)) AS rate,
           avg(cauti_index) FILTER (month >= 10) AS cauti, sum(encounter_volume)::BIGINT AS encounters
    FROM named GROUP BY ALL
)
SELECT own.grouped_by, own.group_value, own.year, own.rate AS avg_readmission_rate,
       round((own.rate / nullif(prior.rate, 0) - 1)::DECIMAL(38, 9), 6)::DOUBLE AS change_ratio,
       own.cauti AS cauti_rolling_3m, own.encounters AS total_encounters
FROM yearly AS own LEFT JOIN yearly AS prior
    ON prior.grouped_by = own.grouped_by AND prior.year = own.year - 1
   AND prior.group_value IS NOT DISTINCT FROM own.group_value
