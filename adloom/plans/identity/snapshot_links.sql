-- The distinct person-device links of every snapshot, and the number of the newest snapshot.
WITH numbered AS (
    SELECT *, snap_year::BIGINT * 1000000 + snap_month * 10000 + snap_day * 100 + snap_hour AS snapshot,
           max(snapshot) OVER () AS newest
    FROM identity_graph
)
SELECT DISTINCT trim(person_id, ' ') AS person_id, trim(entry.id, ' ') AS device_id, snapshot, newest
FROM (SELECT *, unnest(devices) AS entry FROM numbered)
WHERE trim(person_id, ' ') <> '' AND trim(entry.id, ' ') <> ''
