-- Each conversion joined to its touches of the 60 days before, without the time of the build.
-- uses: clean_marketing_events deduped_conversions campaign_attributes
WITH paths AS (
    SELECT c.conversion_event_id, c.anonymous_user_id, c.conversion_tracker_id, c.campaign_id, conversion_at,
           conversion_date, max(c.conversion_value) AS conversion_value,
           min(event_at) FILTER (has_impression) AS first_impression_at,
           max(event_at) FILTER (has_impression) AS last_impression_at,
           min(event_at) FILTER (has_click) AS first_click_at, max(event_at) FILTER (has_click) AS last_click_at,
           count(DISTINCT event_id) FILTER (has_impression) AS impressions,
           count(DISTINCT event_id) FILTER (has_click) AS clicks,
           count(DISTINCT t.campaign_id) AS campaigns, count(DISTINCT creative_id) AS creatives,
           coalesce(sum(cost_micros), 0) / 1e6 AS cost,
           string_agg(DISTINCT supply_inventory_type, ' / ' ORDER BY supply_inventory_type) AS inventory,
           string_agg(DISTINCT device_type, ' / ' ORDER BY device_type) AS devices
    FROM deduped_conversions c
    LEFT JOIN (FROM clean_marketing_events WHERE has_impression OR has_click) t
      ON t.anonymous_user_id = c.anonymous_user_id
          AND event_at BETWEEN conversion_at - INTERVAL 60 DAYS AND conversion_at
    GROUP BY ALL
)
SELECT conversion_event_id, anonymous_user_id, conversion_tracker_id, p.campaign_id, campaign_name, account_id, channel,
       campaign_type, primary_goal, campaign_status, conversion_at, conversion_date, conversion_value,
       first_impression_at, last_impression_at, first_click_at, last_click_at,
       date_sub('hour', first_impression_at, conversion_at) AS hours_from_first_impression_to_conversion,
       date_sub('hour', first_click_at, conversion_at) AS hours_from_first_click_to_conversion,
       CASE WHEN days IS NULL THEN 'No prior impression' WHEN days < 1 THEN '< 1 day' WHEN days <= 5 THEN '1-5 days'
            WHEN days <= 10 THEN '6-10 days' WHEN days <= 20 THEN '11-20 days' WHEN days <= 30 THEN '21-30 days'
            ELSE '> 30 days' END AS impression_to_conversion_bucket,
       CASE WHEN clicks > 0 THEN 'Click path' WHEN impressions > 0 THEN 'View path' ELSE 'Conversion only' END
           AS conversion_path_type,
       impressions > 0 AS has_impression_before_conversion, clicks > 0 AS has_click_before_conversion,
       impressions AS impression_touch_count, clicks AS click_touch_count, campaigns AS touched_campaign_count,
       creatives AS touched_creative_count, cost AS pre_conversion_media_cost,
       coalesce(inventory, 'Unknown') AS supply_inventory_type_list, coalesce(devices, 'Unknown') AS device_type_list
FROM (SELECT *, date_sub('day', first_impression_at, conversion_at) AS days FROM paths) p
JOIN campaign_attributes a ON a.campaign_id IS NOT DISTINCT FROM p.campaign_id
