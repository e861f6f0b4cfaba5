-- Real, dated events with tidy text and filled flags.
SELECT event_id, anonymous_user_id, auction_id, campaign_id, line_item_id, creative_id, conversion_tracker_id,
       conversion_event_id, order_id, event_at, event_at::DATE AS event_date, kind AS event_type,
       coalesce(trim(COLUMNS(['supply_inventory_type', 'device_type', 'country', 'region', 'city']), ' '), 'Unknown'),
       if(isnan(cost_micros), NULL, cost_micros) AS cost_micros,
       if(isnan(conversion_value), NULL, conversion_value) AS conversion_value,
       coalesce(lower(trim(conversion_count_type, ' ')), 'multiple') AS conversion_count_type,
       coalesce(has_impression, kind = 'impression') AS has_impression,
       coalesce(has_click, kind = 'click') AS has_click,
       coalesce(has_conversion, kind = 'conversion') AS has_conversion
FROM (SELECT *, lower(trim(event_type, ' ')) AS kind FROM marketing_events)
WHERE event_at IS NOT NULL AND is_test_event IS NOT TRUE
