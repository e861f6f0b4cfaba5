-- Conversions without the repeated firings of count-once trackers.
-- uses: clean_marketing_events
SELECT event_id AS source_event_id, coalesce(e.conversion_event_id, event_id) AS conversion_event_id, anonymous_user_id,
       conversion_tracker_id, campaign_id, order_id, event_at AS conversion_at, event_date AS conversion_date,
       coalesce(conversion_value, 0) AS conversion_value, conversion_count_type
FROM clean_marketing_events e WHERE has_conversion
QUALIFY conversion_count_type <> 'once' OR row_number() OVER (
    PARTITION BY anonymous_user_id, conversion_tracker_id, coalesce(order_id, e.conversion_event_id, event_id)
    ORDER BY event_at, event_id) = 1
