SELECT * FROM fact_encounters
