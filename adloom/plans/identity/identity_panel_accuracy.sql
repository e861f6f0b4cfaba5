-- The graph's people and the seeded pick against each device's latest verified user.
-- uses: latest_identity_pairs
WITH verified AS (
    SELECT trim(device_id, ' ') AS device_id, last(trim(person_id, ' ') ORDER BY verified_at, verification_id) AS person
    FROM device_verifications WHERE trim(device_id, ' ') <> '' AND trim(person_id, ' ') <> '' GROUP BY 1
), claimed AS (
    SELECT device_id, list(person_id ORDER BY md5('42|' || device_id || '|' || person_id)) AS people
    FROM latest_identity_pairs GROUP BY 1
)
SELECT coalesce(len(people), 0) AS candidates, count(*) AS verified_devices,
       count(*) FILTER (list_contains(people, person)) / count(*) AS listed_share,
       count(*) FILTER (people[1] = person) / count(*) AS picked_share
FROM verified LEFT JOIN claimed USING (device_id) GROUP BY 1
