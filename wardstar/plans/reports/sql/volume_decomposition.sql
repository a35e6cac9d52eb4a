-- uses: dated_facts
WITH nodes AS (
    SELECT (3 - bit_count(grouping(region, state, provider_id)))::INT AS level,
           region, state, provider_id, sum(encounter_volume)::BIGINT AS encounters
    FROM dated_facts
    GROUP BY ROLLUP (region, state, provider_id)
    HAVING count(*) > 0
)
SELECT node.*, node.encounters / nullif(parent.encounters, 0) AS share_of_parent
FROM nodes AS node
LEFT JOIN nodes AS parent
  ON parent.level = node.level - 1
 AND (parent.level < 1 OR parent.region IS NOT DISTINCT FROM node.region)
 AND (parent.level < 2 OR parent.state IS NOT DISTINCT FROM node.state)
