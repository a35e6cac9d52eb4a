-- uses: dated_facts
SELECT region, fiscal_year, fiscal_quarter,
       sum(encounter_volume)::BIGINT AS total_encounters,
       sum(total_encounters) OVER (PARTITION BY region, fiscal_year ORDER BY fiscal_quarter)::BIGINT
           AS fiscal_ytd_encounters,
       avg(readmission_rate) AS avg_readmission_rate,
       weighted_avg(readmission_rate, if(sample_size > 0, sample_size, NULL))
           AS weighted_readmission_rate,
       avg(avg_los_days) AS avg_los, avg(cauti_index) AS avg_cauti
FROM dated_facts
GROUP BY region, fiscal_year, fiscal_quarter
