-- uses: dated_facts
WITH hospitals AS (
    SELECT provider_id, hospital_name, state, avg(cauti_index)::DECIMAL(38, 9)::DOUBLE AS avg_cauti
    FROM dated_facts WHERE cauti_index IS NOT NULL GROUP BY ALL
)
SELECT side,
       row_number() OVER (PARTITION BY side ORDER BY avg_cauti * turn, provider_id)::INT AS rank,
       hospitals.*
FROM hospitals, (VALUES ('top', -1), ('bottom', 1)) AS sides(side, turn)
QUALIFY rank <= 10
