-- Every distinct conversion with each of its distinct touches, in order.
-- uses: clean_marketing_events deduped_conversions
SELECT source_event_id, c.campaign_id AS converting_campaign_id, c.conversion_value AS value, t.campaign_id, has_click,
       row_number() OVER (PARTITION BY source_event_id ORDER BY event_at, event_id) AS number,
       count(*) OVER (PARTITION BY source_event_id) AS length
FROM (SELECT DISTINCT * FROM deduped_conversions) c
JOIN (SELECT DISTINCT * FROM clean_marketing_events WHERE has_impression OR has_click) t
  ON t.anonymous_user_id = c.anonymous_user_id AND event_at BETWEEN conversion_at - INTERVAL 60 DAYS AND conversion_at
