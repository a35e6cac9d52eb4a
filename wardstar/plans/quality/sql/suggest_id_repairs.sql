-- uses: raw_cells
WITH kept(column_name, stored_id) AS (
    SELECT 'provider_id', provider_id FROM dim_hospital
    UNION ALL SELECT 'measure_id', measure_id FROM dim_diagnosis
), sent AS (
    SELECT column_name, raw_value AS delivered_id, count(*) AS row_count
    FROM raw_cells WHERE table_name = 'complications_deaths' AND NOT is_marker GROUP BY ALL
)
SELECT column_name, delivered_id, min(stored_id) AS stored_id, row_count
FROM sent JOIN kept USING (column_name)
WHERE nullif(ltrim(translate(trim(delivered_id, ' '),
                      'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '0'), '')
    = ltrim(translate(trim(stored_id, ' '),
                      'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '0')
GROUP BY ALL
HAVING count(*) = 1 AND min(kept.stored_id) <> delivered_id
