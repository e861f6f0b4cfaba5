-- Null, NaN and blank values per column of four tables.
WITH cells AS (
    SELECT 'ad_log' AS table_name, * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM ad_log) ON COLUMNS(*))
    UNION ALL SELECT 'marketing_events', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM marketing_events) ON COLUMNS(*))
    UNION ALL SELECT 'crm_accounts', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM crm_accounts) ON COLUMNS(*))
    UNION ALL SELECT 'opportunities', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM opportunities) ON COLUMNS(*))
)
SELECT c.table_name, c.column_name, count(name) AS total_rows,
       count(name) FILTER (value[2] IS NULL OR value[1] = 'DOUBLE' AND value[2] IN ('nan', '-nan')) AS null_rows,
       count(name) FILTER (value[1] = 'VARCHAR' AND regexp_full_match(value[2], '[ \t\n\r\f\v]*')) AS blank_rows,
       null_rows + blank_rows AS failed_rows, coalesce(100 * failed_rows / nullif(total_rows, 0), 0) AS missing_pct,
       if(failed_rows = 0, 'pass', 'fail') AS status
FROM information_schema.columns c LEFT JOIN cells ON cells.table_name = c.table_name AND name = c.column_name
WHERE c.table_name IN ('ad_log', 'marketing_events', 'crm_accounts', 'opportunities')
GROUP BY c.table_name, c.column_name
