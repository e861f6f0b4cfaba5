-- How late each shard's rows of each day arrived.
WITH delays AS (
    SELECT *, greatest(epoch_us(received) - epoch_us(request_time), 0) AS delay,
           received::DATE > request_time::DATE AS after_day
    FROM ad_log
)
SELECT shard, request_time::DATE AS log_date, count(*) AS row_count,
       count(*) FILTER (delay > 3600e6) AS over_1_hour, count(*) FILTER (delay > 24 * 3600e6) AS over_1_day,
       count(*) FILTER (delay > 72 * 3600e6) AS over_3_days, count(*) FILTER (after_day) AS after_day_rows,
       coalesce(sum(cost) FILTER (after_day), 0) / 1e6 AS after_day_cost,
       count(*) FILTER (NOT after_day) / count(*) AS same_day_share, max(delay) // 1000000 AS max_delay_seconds
FROM delays GROUP BY ALL
