-- Each account's zone, and the UTC bounds of 2025-09-07 in it.
WITH accounts AS (
    SELECT entity_id AS advertiser_id FROM ad_entities WHERE kind = 'account' UNION SELECT advertiser_id FROM ad_log
), named AS (
    SELECT advertiser_id, a.zone_label, max(z.name) AS zone
    FROM accounts
    LEFT JOIN ad_entities a ON a.kind = 'account' AND a.entity_id = advertiser_id
    LEFT JOIN ad_entities z ON z.kind = 'time_zone' AND z.code = a.zone_label
    GROUP BY ALL
)
SELECT advertiser_id, zone_label, coalesce(known.name, 'UTC') AS zone_id, known.name IS NULL AS is_default,
       timezone('UTC', timezone(zone_id, TIMESTAMP '2025-09-07')) AS day_start_utc,
       timezone('UTC', timezone(zone_id, TIMESTAMP '2025-09-08')) AS day_end_utc
FROM named LEFT JOIN (SELECT DISTINCT name FROM pg_timezone_names()) known ON known.name = zone
