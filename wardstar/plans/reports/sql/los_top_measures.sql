-- uses: hospital_facts
WITH stays AS (
    SELECT hospital_type, measure_name, avg(avg_los_days)::DECIMAL(38, 9) AS stay,
           sum(sample_size)::BIGINT AS total_cases
    FROM hospital_facts WHERE measure_id IS NOT NULL GROUP BY ALL
)
SELECT hospital_type, measure_name, round(stay, 1)::DOUBLE AS avg_los, total_cases,
       (row_number() OVER longest_first)::INT AS los_rank
FROM stays
WINDOW longest_first AS (
    PARTITION BY hospital_type ORDER BY stay DESC NULLS FIRST, measure_name NULLS LAST)
QUALIFY los_rank <= 10
