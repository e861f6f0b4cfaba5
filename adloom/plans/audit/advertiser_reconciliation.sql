-- Each account-shard-day's log totals against its stats. Gaps are rounded half to even in whole numbers.
WITH logged AS (
    SELECT request_time::DATE AS audit_date, advertiser_id, shard,
           coalesce(sum(cost), 0) AS cost, coalesce(sum(has_won), 0) AS imps, coalesce(sum(has_click), 0) AS clicks,
           coalesce(sum(has_conv), 0) AS conv, coalesce(sum(has_ltconv), 0) AS ltconv
    FROM ad_log GROUP BY ALL
), reported AS (
    SELECT cached_hour::DATE AS audit_date, user_id AS advertiser_id,
           coalesce(sum(cost), 0) AS cost, coalesce(sum(imp), 0) AS imps, coalesce(sum(click), 0) AS clicks,
           if(sum(skan_conv) > 0, greatest(sum(conv) - sum(skan_conv), 0), coalesce(sum(conv), 0)) AS conv,
           if(sum(skan_conv) > 0, greatest(sum(ltc) - sum(skan_conv), 0), coalesce(sum(ltc), 0)) AS ltconv
    FROM campaign_stats GROUP BY ALL
), metrics AS (
    SELECT audit_date, advertiser_id, shard, unnest(['cost', 'imps', 'clicks', 'conv', 'ltconv']) AS metric,
           unnest([l.cost, l.imps, l.clicks, l.conv, l.ltconv]) AS log,
           unnest([r.cost, r.imps, r.clicks, r.conv, r.ltconv]) AS stats
    FROM logged l LEFT JOIN reported r USING (audit_date, advertiser_id)
), gaps AS (
    SELECT *, if(metric = 'cost', 100, 1) AS step, abs(stats - log) AS size,
           sign(stats - log) * step * (size // step + (2 * (size % step) + size // step % 2 > step)::INT
                                       * (step > 1)::INT) AS diff,
           abs(diff) * 1000000 AS scaled, nullif(abs(log), 0) AS base,
           sign(diff) * sign(log) * (scaled // base + (2 * (scaled % base) > base
                                     OR 2 * (scaled % base) = base AND scaled // base % 2 = 1)::INT) / 1e4 AS pct
    FROM metrics
), wide AS (
    SELECT audit_date, advertiser_id, shard,
           map_from_entries(list((metric, {log: log::BIGINT, stats: stats::BIGINT, diff: diff::BIGINT, pct: pct})))
               AS m,
           bool_and(stats IS NULL) AS stats_missing,
           coalesce(bool_or(abs(pct) > 0.5 OR log = 0 AND diff <> 0), false) AS automation_flag
    FROM gaps GROUP BY ALL
)
SELECT audit_date, advertiser_id, shard,
       m['cost'].log / 1e6 AS log_cost, m['imps'].log AS log_imps, m['clicks'].log AS log_clicks,
       m['conv'].log AS log_conv, m['ltconv'].log AS log_ltconv,
       m['cost'].stats / 1e6 AS stats_cost, m['imps'].stats AS stats_imps, m['clicks'].stats AS stats_clicks,
       m['conv'].stats AS stats_conv, m['ltconv'].stats AS stats_ltconv,
       m['cost'].diff / 1e6 AS cost_diff, m['cost'].pct AS cost_pct,
       m['imps'].diff AS imps_diff, m['imps'].pct AS imps_pct,
       m['clicks'].diff AS clicks_diff, m['clicks'].pct AS clicks_pct,
       m['conv'].diff AS conv_diff, m['conv'].pct AS conv_pct,
       m['ltconv'].diff AS ltconv_diff, m['ltconv'].pct AS ltconv_pct,
       stats_missing, automation_flag
FROM wide
