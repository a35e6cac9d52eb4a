-- uses: hospital_scorecard
SELECT provider_id, hospital_name, region, avg_los, avg_readmission
FROM hospital_scorecard
WHERE avg_los IS NOT NULL AND avg_readmission IS NOT NULL
