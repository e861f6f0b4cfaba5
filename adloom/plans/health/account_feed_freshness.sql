-- The age of each account's newest log row and stats row.
SELECT advertiser_id, last_log_time, last_stats_hour,
       (DATE '2025-09-09' - last_log_time::DATE)::INT AS log_age_days,
       (DATE '2025-09-09' - last_stats_hour::DATE)::INT AS stats_age_days,
       if(log_age_days <= 2, 'pass', 'fail') AS log_status, if(stats_age_days <= 2, 'pass', 'fail') AS stats_status,
       stats_age_days - log_age_days AS stats_lag_days
FROM (SELECT advertiser_id, max(request_time) AS last_log_time FROM ad_log GROUP BY ALL)
FULL JOIN (SELECT user_id AS advertiser_id, max(cached_hour) AS last_stats_hour FROM campaign_stats GROUP BY ALL)
USING (advertiser_id)
