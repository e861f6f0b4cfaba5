-- The named log with each row's person and partner id.
-- uses: named_log device_person_assignment partner_crosswalk_load
SELECT l.*, coalesce(r.person_id, a.person_id) AS person_id, x.partner_id,
       CASE WHEN r.person_id IS NOT NULL THEN 'request_duid_sha256'
            WHEN a.person_id IS NOT NULL THEN 'most_associated_duid_sha256' END AS match_source
FROM named_log l
LEFT JOIN device_person_assignment r ON r.device_id = request_duid_sha256
LEFT JOIN device_person_assignment a ON a.device_id = most_associated_duid_sha256
LEFT JOIN partner_crosswalk_load x ON x.person_id = coalesce(r.person_id, a.person_id)
