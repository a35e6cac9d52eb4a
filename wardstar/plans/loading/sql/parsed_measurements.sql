-- uses: typed_results
SELECT delivered.score AS score_text, delivered."sample" AS sample_text, score, sample_size,
       sample_size AS encounter_volume
FROM typed_results
