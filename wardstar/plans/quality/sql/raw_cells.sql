-- Every text cell of the two raw tables.
WITH cells AS (
    SELECT 'hospital_general' AS table_name, column_name, raw_value FROM hospital_general
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (fetched_at))))
    UNION ALL
    SELECT 'complications_deaths', column_name, raw_value FROM complications_deaths
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (fetched_at))))
)
SELECT *, raw_value IN ('Not Available', 'N/A', '') AS is_marker FROM cells
