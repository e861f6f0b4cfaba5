-- When each link was first and last seen.
-- uses: snapshot_links
SELECT person_id, device_id, min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot,
       count(*) AS snapshots_seen,
       CASE WHEN NOT bool_or(snapshot = newest) THEN 'retired' WHEN count(*) = 1 THEN 'new' ELSE 'kept' END AS status
FROM snapshot_links GROUP BY ALL
