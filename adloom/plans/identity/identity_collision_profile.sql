-- How many keys of each hop have each number of candidates.
-- uses: latest_identity_pairs partner_crosswalk_load
WITH keys(hop, candidates) AS (
    SELECT 'device_to_person', count(*) FROM latest_identity_pairs GROUP BY device_id
    UNION ALL SELECT 'person_to_partner', candidates FROM partner_crosswalk_load
)
SELECT hop, candidates, count(*) AS key_count, count(*) / sum(count(*)) OVER (PARTITION BY hop) AS key_share
FROM keys GROUP BY hop, candidates
