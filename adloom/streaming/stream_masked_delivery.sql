-- Every log row, masked and in local time.
-- uses: named_log
SELECT auction_id, advertiser_id, local_time::DATE AS local_date, local_time AS request_time, l.campaign_id,
       e.name AS campaign_name, zipcode, ip_address, device_id, user_agent, coalesce(cost, 0) / 1e6 AS cost
FROM named_log l LEFT JOIN ad_entities e ON kind = 'campaign' AND entity_id = l.campaign_id
