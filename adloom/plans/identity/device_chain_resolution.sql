-- Each logged device's nearest known device, found breadth first.
-- uses: device_person_assignment
WITH RECURSIVE ends AS MATERIALIZED (
    SELECT DISTINCT unnest([request_duid_sha256, most_associated_duid_sha256]) AS a,
                    unnest([most_associated_duid_sha256, request_duid_sha256]) AS b
    FROM ad_log
), nearest(device_id, hops, anchor) USING KEY (device_id) AS (
    SELECT device_id, 0, device_id FROM device_person_assignment
    UNION ALL
    SELECT b, min(hops) + 1, min(anchor) FROM nearest JOIN ends ON a = device_id
    WHERE b <> '' AND b NOT IN (SELECT device_id FROM recurring.nearest) GROUP BY b
)
SELECT d.device_id, hops, anchor AS anchor_device_id, person_id
FROM (SELECT DISTINCT a AS device_id FROM ends WHERE a <> '') d
LEFT JOIN nearest n ON n.device_id = d.device_id
LEFT JOIN device_person_assignment p ON p.device_id = anchor
