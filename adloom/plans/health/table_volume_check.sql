-- A first run, which has no earlier sizes to compare with.
SELECT table_name, DATE '2025-09-09' AS snapshot_date, row_count, NULL::BIGINT AS previous_count,
       NULL::DOUBLE AS drop_share, 'pass' AS status, 0::BIGINT AS failed_rows
FROM (SELECT 'ad_log' AS table_name, count(*) AS row_count FROM ad_log
      UNION ALL SELECT 'campaign_stats', count(*) FROM campaign_stats
      UNION ALL SELECT 'marketing_events', count(*) FROM marketing_events
      UNION ALL SELECT 'opportunities', count(*) FROM opportunities)
