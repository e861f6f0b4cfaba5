-- Nine checks of the warehouse tables and their score, without the free-text detail.
WITH counted(check_name, table_name, column_name, failed_rows) AS (
    SELECT 'duplicate_primary_key', 'dim_campaigns', 'campaign_id', count(*)
    FROM (FROM dim_campaigns QUALIFY count(*) OVER (PARTITION BY campaign_id) > 1)
    UNION ALL SELECT 'duplicate_primary_key', 'marketing_events', 'event_id', count(*)
    FROM (FROM marketing_events QUALIFY count(*) OVER (PARTITION BY event_id) > 1)
    UNION ALL SELECT 'missing_values', 'dim_campaigns', 'campaign_name', count(*)
    FROM dim_campaigns WHERE regexp_full_match(campaign_name, '[ \t\n\r\f\v]*') IS NOT FALSE
    UNION ALL SELECT 'missing_values', 'marketing_events', 'anonymous_user_id', count(*)
    FROM marketing_events WHERE regexp_full_match(anonymous_user_id, '[ \t\n\r\f\v]*') IS NOT FALSE
    UNION ALL SELECT 'referential_integrity', 'dim_campaigns', 'account_id', count(*)
    FROM dim_campaigns ANTI JOIN crm_accounts USING (account_id)
    UNION ALL SELECT 'referential_integrity', 'marketing_events', 'campaign_id', count(*)
    FROM marketing_events ANTI JOIN dim_campaigns USING (campaign_id)
    UNION ALL SELECT 'referential_integrity', 'daily_delivery', 'campaign_id', count(*)
    FROM daily_delivery ANTI JOIN dim_campaigns USING (campaign_id)
), feeds(table_name, column_name, newest, rows) AS (
    SELECT 'marketing_events', 'loaded_at', max(loaded_at)::DATE, count(*) FROM marketing_events
    UNION ALL SELECT 'daily_delivery', 'activity_date', max(activity_date), count(*) FROM daily_delivery
), results AS (
    SELECT *, failed_rows > 0 AS failed FROM counted
    UNION ALL BY NAME
    SELECT 'freshness' AS check_name, table_name, column_name,
           coalesce(DATE '2025-09-09' - newest > 2, true) AS failed, if(failed, rows, 0) AS failed_rows
    FROM feeds
)
SELECT check_name, table_name, column_name, if(failed, 'fail', 'pass') AS status, failed_rows,
       round_even(100 * avg((NOT failed)::INT) OVER (), 1) AS health_score
FROM results
