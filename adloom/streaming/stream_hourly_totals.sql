-- Distinct events per account and UTC hour.
SELECT advertiser_id, date_trunc('hour', request_time) AS hour_start, count(*) AS event_count,
       coalesce(sum(has_won), 0)::BIGINT AS impressions, coalesce(sum(has_click), 0)::BIGINT AS clicks,
       coalesce(sum(has_conv), 0)::BIGINT AS conversions, coalesce(sum(has_ltconv), 0)::BIGINT AS lt_conversions,
       coalesce(sum(cost), 0) / 1e6 AS cost
FROM (SELECT DISTINCT * EXCLUDE (received) FROM ad_log) GROUP BY ALL
