-- All impressions, clicks and conversions in the partner's layout.
-- uses: stitched_log
SELECT partner_id, campaign_group_id AS campaign_id, campaign_group_name AS campaign_name, l.campaign_id AS ad_group_id,
       l.campaign_name AS ad_group_name, advertiser_id, advertiser_name, supply_inventory_type AS media_type,
       matched_cseg_and_rt AS audience_id, audience AS audience_name, creative_id, creative_name, device_type,
       CASE WHEN has_click = 1 THEN 'click' WHEN has_won = 1 THEN 'impression' END AS event_type,
       auction_id AS event_id, coalesce(cost, 0) / 1e6 AS total_cost, local_time AS timestamp
FROM stitched_log l WHERE 1 IN (has_won, has_click, has_conv)
