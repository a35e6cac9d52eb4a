-- uses: hospital_scorecard
SELECT *, percent_rank() OVER (ORDER BY composite_score DESC NULLS FIRST) AS score_percentile
FROM hospital_scorecard
QUALIFY NOT (score_percentile > 0.1 AND score_percentile < 0.9)
