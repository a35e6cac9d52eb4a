-- uses: judged_pages
WITH sized AS (
    SELECT *, coalesce(json_array_length(document, '$.results'), 0) AS records,
           row_number() OVER (PARTITION BY download_id, dataset, page_offset ORDER BY records DESC)
               AS landing
    FROM judged_pages
)
SELECT download_id, dataset, count(*) AS page_count, count(*) - count(document) AS bad_pages,
       max(TRY_CAST(document ->> '$.count' AS BIGINT))
           FILTER (json_type(document, '$.count') LIKE '%BIGINT') AS announced_records,
       (sum(records) FILTER (landing = 1))::BIGINT AS landed_records,
       CASE sign(landed_records - announced_records)
           WHEN 0 THEN 'complete' WHEN -1 THEN 'short' WHEN 1 THEN 'over' ELSE 'unknown'
       END AS status
FROM sized
GROUP BY download_id, dataset
