-- Reported delivery per campaign and day.
WITH tidy AS (
    SELECT *, coalesce(trim(supply_inventory_type, ' '), 'Unknown') AS inventory,
           coalesce(trim(device_type, ' '), 'Unknown') AS device
    FROM daily_delivery WHERE activity_date IS NOT NULL
)
SELECT activity_date, campaign_id, coalesce(sum(impressions), 0)::BIGINT AS impressions,
       coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(conversions), 0)::BIGINT AS platform_conversions,
       coalesce(sum(reach_count), 0)::BIGINT AS reach_count,
       coalesce(sum(if(isnan(media_cost), NULL, media_cost)::DECIMAL(28, 9)), 0)::DOUBLE AS media_cost,
       count(DISTINCT line_item_id) AS line_item_count,
       string_agg(DISTINCT inventory, ' / ' ORDER BY inventory) AS supply_inventory_type_list,
       string_agg(DISTINCT device, ' / ' ORDER BY device) AS device_type_list,
       coalesce(sum(clicks), 0) / nullif(sum(impressions), 0) AS click_through_rate,
       coalesce(sum(impressions), 0) / nullif(sum(reach_count), 0) AS average_frequency
FROM tidy GROUP BY ALL
