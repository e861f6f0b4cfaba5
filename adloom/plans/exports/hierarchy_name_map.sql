-- Every complete branch from account to creative.
SELECT DISTINCT a.entity_id AS account_id, a.name AS account_name, s.entity_id AS advertiser_id,
       s.name AS advertiser_name, g.entity_id AS campaign_group_id, g.name AS campaign_group_name,
       c.entity_id AS campaign_id, c.name AS campaign_name, c.campaign_type,
       n.entity_id AS creative_id, n.name AS creative_name
FROM ad_entities link
JOIN ad_entities c ON c.kind = 'campaign' AND c.entity_id = link.campaign_id
JOIN ad_entities n ON n.kind = 'creative' AND n.entity_id = link.native_ad_id
JOIN ad_entities g ON g.kind = 'line_item' AND g.entity_id = c.line_item_id
JOIN ad_entities s ON s.kind = 'sub_advertiser' AND s.entity_id = c.sub_advertiser_id
JOIN ad_entities a ON a.kind = 'account' AND a.entity_id = c.user_id
WHERE link.kind = 'campaign_creative'
