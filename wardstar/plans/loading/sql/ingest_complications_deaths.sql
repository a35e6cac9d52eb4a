-- uses: page_results
SELECT * EXCLUDE (page_id, record_no, fetched_at, period_start) FROM page_results
