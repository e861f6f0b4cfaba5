-- The masked log with its local time and every name that can be looked up for it.
-- uses: privacy_safe_log account_timezones hierarchy_name_map
WITH codes AS (SELECT kind, code, name, display_name FROM ad_entities WHERE code <> '')
SELECT l.*, timezone(z.zone_id, timezone('UTC', request_time)) AS local_time, h.* EXCLUDE (advertiser_id, campaign_id),
       if(EXISTS (FROM codes WHERE kind = 'custom_segment' AND code = matched_cseg_and_rt),
          (SELECT min(coalesce(display_name, name)) FROM codes
              WHERE kind = 'custom_segment' AND code = matched_cseg_and_rt),
          (SELECT min(name) FROM codes WHERE kind = 'rt_segment' AND code = matched_cseg_and_rt)) AS audience,
       (SELECT min(name) FROM codes WHERE kind = 'market' AND code = dma) AS dma_name,
       (SELECT min(name) FROM codes WHERE kind = 'tracker' AND code = conv_tracker_id) AS conversion_name,
       (SELECT min(name) FROM ad_entities WHERE kind = 'network' AND entity_id = network_id) AS network_name,
       (SELECT min(name) FROM codes WHERE kind = 'deal' AND code = deal_id) AS deal_name,
       if(EXISTS (FROM codes WHERE kind = 'own_deal' AND code = deal_id), deal_id, '') AS shown_deal_id
FROM privacy_safe_log l
JOIN account_timezones z ON z.advertiser_id = l.advertiser_id
LEFT JOIN hierarchy_name_map h ON h.campaign_id = l.campaign_id AND h.creative_id = l.nativead_id
