-- Delivery per account, local weekday and local hour.
-- uses: named_log
SELECT advertiser_id, isodow(local_time)::INT AS local_weekday, hour(local_time)::INT AS local_hour,
       count(DISTINCT local_time::DATE) AS active_days, coalesce(sum(has_won), 0)::BIGINT AS impressions,
       coalesce(sum(has_click), 0)::BIGINT AS clicks, coalesce(sum(cost), 0) / 1e6 AS cost,
       coalesce(sum(cost_usd), 0) / 1e6 AS cost_usd,
       sum(if(regexp_full_match(total_time_on_site, '-?[0-9]+(\.[0-9]+)?'), try_cast(total_time_on_site AS DOUBLE), 0))
           AS seconds_on_site
FROM named_log GROUP BY ALL
