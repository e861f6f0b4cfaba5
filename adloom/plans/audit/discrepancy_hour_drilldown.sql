-- Campaign-hours in which log and stats differ by more than 0.5%.
WITH logged AS (
    SELECT advertiser_id, campaign_id, date_trunc('hour', request_time) AS hour_start,
           sum(has_won) AS imps, sum(has_click) AS clicks, sum(cost) AS cost
    FROM ad_log GROUP BY ALL
), reported AS (
    SELECT user_id AS advertiser_id, campaign_id, date_trunc('hour', cached_hour) AS hour_start,
           sum(imp) AS imps, sum(click) AS clicks, sum(cost) AS cost
    FROM campaign_stats GROUP BY ALL
)
SELECT coalesce(l.advertiser_id, s.advertiser_id) AS advertiser_id,
       coalesce(l.campaign_id, s.campaign_id) AS campaign_id,
       coalesce(l.hour_start, s.hour_start) AS hour_start,
       CASE WHEN s.hour_start IS NULL THEN 'log_only' WHEN l.hour_start IS NULL THEN 'stats_only' ELSE 'both' END
           AS found_in,
       coalesce(l.imps, 0)::BIGINT AS log_imps, coalesce(s.imps, 0)::BIGINT AS stats_imps,
       coalesce(l.clicks, 0)::BIGINT AS log_clicks, coalesce(s.clicks, 0)::BIGINT AS stats_clicks,
       coalesce(l.cost, 0)::BIGINT AS log_cost_micros, coalesce(s.cost, 0)::BIGINT AS stats_cost_micros
FROM logged l FULL JOIN reported s
  ON l.advertiser_id = s.advertiser_id AND l.campaign_id = s.campaign_id AND l.hour_start = s.hour_start
WHERE abs(stats_imps - log_imps) * 200 > abs(log_imps) OR abs(stats_clicks - log_clicks) * 200 > abs(log_clicks)
   OR abs(stats_cost_micros - log_cost_micros) * 200 > abs(log_cost_micros)
