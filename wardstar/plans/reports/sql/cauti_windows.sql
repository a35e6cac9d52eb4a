-- Each catheter-infection fact, once for every month whose three-month window holds it.
-- uses: dated_facts
SELECT state, shown.year, shown.month, cauti_index, fact.month = shown.month AS is_own
FROM (SELECT DISTINCT year, month FROM calendar_days) AS shown
JOIN dated_facts AS fact
  ON (shown.year - fact.year) * 12 + shown.month - fact.month BETWEEN 0 AND 2
WHERE cauti_index IS NOT NULL
