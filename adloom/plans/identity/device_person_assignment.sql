-- Each logged device's seeded pick among its people.
-- uses: latest_identity_pairs
SELECT device_id, arg_min(person_id, md5('42|' || device_id || '|' || person_id)) AS person_id, count(*) AS candidates
FROM latest_identity_pairs
WHERE device_id IN (SELECT unnest([request_duid_sha256, most_associated_duid_sha256]) FROM ad_log)
GROUP BY device_id
