-- Account-days on which log and stats, both present, differ by more than 0.5%.
WITH logged AS (
    SELECT request_time::DATE AS audit_date, advertiser_id, coalesce(sum(has_won), 0)::BIGINT AS log_imps,
           coalesce(sum(has_click), 0)::BIGINT AS log_clicks, coalesce(sum(cost), 0)::BIGINT AS log_cost_micros
    FROM ad_log GROUP BY ALL
), reported AS (
    SELECT cached_hour::DATE AS audit_date, user_id AS advertiser_id, coalesce(sum(imp), 0)::BIGINT AS stats_imps,
           coalesce(sum(click), 0)::BIGINT AS stats_clicks, coalesce(sum(cost), 0)::BIGINT AS stats_cost_micros
    FROM campaign_stats GROUP BY ALL
)
SELECT audit_date, advertiser_id, log_imps, stats_imps, log_clicks, stats_clicks, log_cost_micros, stats_cost_micros
FROM logged JOIN reported USING (audit_date, advertiser_id)
WHERE abs(stats_imps - log_imps) * 200 > abs(log_imps) OR abs(stats_clicks - log_clicks) * 200 > abs(log_clicks)
   OR abs(stats_cost_micros - log_cost_micros) * 200 > abs(log_cost_micros)
