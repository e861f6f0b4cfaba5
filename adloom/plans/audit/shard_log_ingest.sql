-- What each shard logged on each UTC date.
WITH events AS (
    SELECT shard, request_time::DATE AS log_date, count(*) AS events
    FROM (SELECT DISTINCT * EXCLUDE (received) FROM ad_log) GROUP BY ALL
)
SELECT l.shard, log_date, count(*) AS row_count, count(*) - min(events) AS repeated_rows,
       count(DISTINCT advertiser_id) AS accounts, count(DISTINCT auction_id) AS auctions,
       min(request_time) AS first_time, max(request_time) AS last_time, coalesce(sum(cost), 0)::BIGINT AS cost_micros
FROM ad_log l JOIN events e ON e.shard = l.shard AND e.log_date = l.request_time::DATE
GROUP BY ALL
