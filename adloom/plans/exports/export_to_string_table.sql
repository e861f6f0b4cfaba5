-- The log as text that is never null.
SELECT auction_id, request_time::VARCHAR AS request_time, advertiser_id::VARCHAR AS advertiser_id,
       coalesce(campaign_id::VARCHAR, '') AS campaign_id, coalesce(nativead_id::VARCHAR, '') AS nativead_id,
       coalesce(network_id::VARCHAR, '') AS network_id, coalesce(device_type, '') AS device_type,
       coalesce(page, '') AS page, coalesce(has_won, 0)::VARCHAR AS has_won,
       regexp_replace(printf('%.6f', coalesce(cost, 0) / 1e6), '0{1,5}$', '') AS cost
FROM ad_log
