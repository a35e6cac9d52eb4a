-- uses: hospital_scorecard
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY composite_score DESC NULLS FIRST, provider_id) AS place
    FROM hospital_scorecard
)
SELECT place AS report_position,
       row_number() OVER (PARTITION BY state ORDER BY place) AS state_position,
       provider_id, hospital_name, state, composite_score
FROM placed
