-- Each feed's daily row count against that of its previous day with rows.
WITH times(table_name, time) AS (
    SELECT 'ad_log', request_time FROM ad_log
    UNION ALL SELECT 'campaign_stats', cached_hour FROM campaign_stats
    UNION ALL SELECT 'marketing_events', event_at FROM marketing_events
    UNION ALL SELECT 'daily_delivery', activity_date FROM daily_delivery
), days AS (
    SELECT table_name, time::DATE AS snapshot_date, count(*) AS row_count FROM times WHERE time IS NOT NULL GROUP BY ALL
)
SELECT *, lag(row_count) OVER (PARTITION BY table_name ORDER BY snapshot_date) AS previous_count,
       (previous_count - row_count) / previous_count AS drop_share,
       if(row_count * 5 < previous_count * 4, 'fail', 'pass') AS status,
       if(status = 'fail', row_count, 0) AS failed_rows
FROM days
