-- People connected through shared devices, found by transitive closure.
-- uses: latest_identity_pairs
WITH RECURSIVE neighbours AS MATERIALIZED (
    SELECT DISTINCT x.person_id AS a, y.person_id AS b
    FROM latest_identity_pairs x JOIN latest_identity_pairs y USING (device_id)
), connected(a, b) AS (
    SELECT a, b FROM neighbours
    UNION SELECT c.a, n.b FROM connected c JOIN neighbours n ON n.a = c.b
), members AS (
    SELECT a AS person_id, min(b) AS cluster_id FROM connected GROUP BY a
), sizes AS (
    SELECT cluster_id, count(DISTINCT person_id) AS cluster_persons, count(DISTINCT device_id) AS cluster_devices
    FROM members JOIN latest_identity_pairs USING (person_id) GROUP BY cluster_id
)
SELECT person_id, cluster_id, cluster_persons, cluster_devices FROM members JOIN sizes USING (cluster_id)
