SELECT 'raw' AS namespace, 'hospital_quality' AS table_name, 18 AS column_count,
       0::BIGINT AS row_count
UNION ALL SELECT 'analytics', 'dim_date', 12, 3287
UNION ALL SELECT 'analytics', 'dim_hospital', 14, count(*) FROM dim_hospital
UNION ALL SELECT 'analytics', 'dim_diagnosis', 6, count(*) FROM dim_diagnosis
UNION ALL SELECT 'analytics', 'fact_encounters', 13, count(*) FROM fact_encounters
