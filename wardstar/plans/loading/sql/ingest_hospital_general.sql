-- uses: page_hospitals
SELECT * EXCLUDE (fetched_at) FROM page_hospitals
