-- Every account's full delivery through its local 2025-09-08.
-- uses: named_log
SELECT auction_id, local_time AS request_time, local_time::DATE::TIMESTAMP AS request_date,
       date_trunc('hour', local_time) AS request_hour, advertiser_id, campaign_id, nativead_id,
       shown_deal_id AS deal_id, page, zipcode, ip_address, user_agent,
       coalesce(has_won, 0) AS has_won, coalesce(has_click, 0) AS has_click, coalesce(has_conv, 0) AS has_conv,
       coalesce(cost, 0) / 1e6 AS cost, coalesce(campaign_conversion_revenue, 0) / 1e6 AS campaign_conversion_revenue,
       coalesce(addon_cost, 0) AS addon_cost, account_name, advertiser_name, campaign_group_name, campaign_name,
       campaign_type, creative_name, audience, dma_name, conversion_name, network_name, deal_name
FROM named_log WHERE local_time::DATE <= DATE '2025-09-08'
