-- Events whose partner id differs between the last two snapshots.
-- uses: snapshot_links partner_crosswalk_load
WITH ranked AS (
    SELECT DISTINCT snap_year::BIGINT * 1000000 + snap_month * 10000 + snap_day * 100 + snap_hour AS snapshot,
           dense_rank() OVER (ORDER BY snapshot DESC) AS age
    FROM identity_graph
), picks AS (
    SELECT age, device_id, arg_min(person_id, md5('42|' || device_id || '|' || person_id)) AS person_id
    FROM snapshot_links JOIN ranked USING (snapshot) GROUP BY ALL
)
SELECT auction_id AS event_id, advertiser_id, request_time, o.partner_id AS old_partner_id,
       n.partner_id AS new_partner_id,
       CASE WHEN o.partner_id IS NULL THEN 'gained' WHEN n.partner_id IS NULL THEN 'lost' ELSE 'changed' END
           AS change_type,
       coalesce(cost, 0) / 1e6 AS total_cost
FROM ad_log
LEFT JOIN picks old_r ON old_r.age = 2 AND old_r.device_id = request_duid_sha256
LEFT JOIN picks old_a ON old_a.age = 2 AND old_a.device_id = most_associated_duid_sha256
LEFT JOIN picks new_r ON new_r.age = 1 AND new_r.device_id = request_duid_sha256
LEFT JOIN picks new_a ON new_a.age = 1 AND new_a.device_id = most_associated_duid_sha256
LEFT JOIN partner_crosswalk_load o ON o.person_id = coalesce(old_r.person_id, old_a.person_id)
LEFT JOIN partner_crosswalk_load n ON n.person_id = coalesce(new_r.person_id, new_a.person_id)
WHERE 1 IN (has_won, has_click, has_conv) AND o.partner_id IS DISTINCT FROM n.partner_id
