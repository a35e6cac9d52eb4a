-- uses: length_limits, calendar_days
WITH cells AS (
    SELECT 'dim_hospital' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_hospital)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_diagnosis', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_diagnosis)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_encounters', 'encounter_key', encounter_key::VARCHAR FROM fact_encounters
), counted AS (
    SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS holders FROM cells
)
SELECT table_name, column_name, 'primary_key' AS rule, count(*) FILTER (holders <> 1) AS violations
FROM counted WHERE column_name LIKE '%key' GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'unique', count(*) FILTER (holders > 1)
FROM counted WHERE column_name LIKE '%id' GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'not_null', count(*) FILTER (cell IS NULL)
FROM counted WHERE column_name LIKE '%id' GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'max_length', count(*) FILTER (length(cell) > max_length)
FROM cells JOIN length_limits USING (column_name) GROUP BY ALL
UNION ALL
SELECT 'fact_encounters', 'hospital_key', 'foreign_key', count(hospital_key)
FROM fact_encounters ANTI JOIN dim_hospital USING (hospital_key)
UNION ALL
SELECT 'fact_encounters', 'diagnosis_key', 'foreign_key', count(diagnosis_key)
FROM fact_encounters ANTI JOIN dim_diagnosis USING (diagnosis_key)
UNION ALL
SELECT 'fact_encounters', 'date_key', 'foreign_key', count(date_key)
FROM fact_encounters ANTI JOIN calendar_days USING (date_key)
