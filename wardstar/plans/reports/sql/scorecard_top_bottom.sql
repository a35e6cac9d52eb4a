-- uses: hospital_scorecard
SELECT side,
       row_number() OVER (PARTITION BY side ORDER BY composite_score * turn, provider_id)::INT
           AS rank,
       hospital_scorecard.*
FROM hospital_scorecard, (VALUES ('top', -1), ('bottom', 1)) AS sides(side, turn)
WHERE composite_score IS NOT NULL
QUALIFY rank <= 10
