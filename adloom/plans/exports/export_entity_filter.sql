-- Each account's rows of its own video and connected-TV campaigns within a range of local dates.
-- uses: named_log
SELECT auction_id, advertiser_id, campaign_id, request_time AS request_time_utc, local_time AS request_time,
       coalesce(cost, 0) / 1e6 AS cost
FROM named_log l
WHERE local_time::DATE BETWEEN DATE '2025-08-01' AND DATE '2025-09-07'
  AND EXISTS (FROM ad_entities e WHERE kind = 'campaign' AND entity_id = l.campaign_id AND user_id = l.advertiser_id
              AND e.campaign_type IN ('video', 'ctv'))
