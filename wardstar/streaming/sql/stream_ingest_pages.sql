-- uses: page_results
SELECT * EXCLUDE (footnote, period_start) FROM page_results
