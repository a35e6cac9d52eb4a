-- uses: dated_facts
WITH monthly AS (
    SELECT state, year, month, month_name, avg(cauti_index) AS own
    FROM dated_facts WHERE category = 'Infection' GROUP BY ALL
), windowed AS (
    SELECT *, list_avg([own, lag(own, 1) OVER in_turn, lag(own, 2) OVER in_turn]) AS recent
    FROM monthly
    WINDOW in_turn AS (PARTITION BY state ORDER BY year, month)
)
SELECT state, year, month, month_name,
       round(own::DECIMAL(38, 9), 3)::DOUBLE AS monthly_cauti,
       round(recent::DECIMAL(38, 9), 3)::DOUBLE AS rolling_3m_avg
FROM windowed
