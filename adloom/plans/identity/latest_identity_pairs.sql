-- The links of the newest snapshot.
-- uses: snapshot_links
SELECT person_id, device_id FROM snapshot_links WHERE snapshot = newest
