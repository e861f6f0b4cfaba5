-- The distinct conversions that survive deduplication.
-- uses: deduped_conversions
SELECT DISTINCT source_event_id AS event_id, anonymous_user_id, conversion_tracker_id,
       coalesce(order_id, conversion_event_id) AS dedupe_key, campaign_id, conversion_at, conversion_value
FROM deduped_conversions
