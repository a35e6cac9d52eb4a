-- uses: dated_facts
WITH RECURSIVE scaled AS (
    SELECT provider_id, year, month,
           (cauti_index - avg(cauti_index) OVER measure) / stddev_pop(cauti_index) OVER measure AS excess
    FROM dated_facts WHERE cauti_index IS NOT NULL AND measure_id IS NOT NULL
    WINDOW measure AS (PARTITION BY measure_id)
    QUALIFY min(cauti_index) OVER measure < max(cauti_index) OVER measure
), months AS MATERIALIZED (
    SELECT provider_id, year, month, count(*) AS fact_count, avg(excess) AS excess,
           row_number() OVER (PARTITION BY provider_id ORDER BY year, month) AS turn
    FROM scaled GROUP BY provider_id, year, month
), chart(provider_id, turn, cusum) AS (
    SELECT DISTINCT provider_id, 0::BIGINT, 0::DOUBLE FROM months
    UNION ALL
    SELECT months.provider_id, months.turn,
           round(greatest(if(cusum > 4, 0, cusum) + excess - 0.5, 0)::DECIMAL(38, 9), 6)::DOUBLE
    FROM chart JOIN months ON months.provider_id = chart.provider_id AND months.turn = chart.turn + 1
)
SELECT provider_id, year, month, fact_count, cusum, cusum > 4 AS is_alert
FROM months JOIN chart USING (provider_id, turn)
