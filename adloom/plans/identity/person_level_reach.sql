-- Each line item's reach in devices and in people.
-- uses: stitched_log
WITH shown AS (
    SELECT *, count(person_id) OVER (PARTITION BY advertiser_id, line_item_id, uniq_imp_id) = 0 AS unresolved
    FROM stitched_log WHERE has_won > 0 AND line_item_id IS NOT NULL AND uniq_imp_id IS NOT NULL
)
SELECT advertiser_id, line_item_id, sum(has_won)::BIGINT AS impressions,
       coalesce(sum(has_won) FILTER (person_id IS NOT NULL), 0)::BIGINT AS resolved_impressions,
       count(DISTINCT uniq_imp_id) AS device_reach, count(DISTINCT person_id) AS person_reach,
       count(DISTINCT uniq_imp_id) FILTER (unresolved) AS unresolved_devices,
       resolved_impressions / nullif(person_reach, 0) AS person_frequency
FROM shown GROUP BY advertiser_id, line_item_id
