-- uses: wide_facts
SELECT * FROM wide_facts
