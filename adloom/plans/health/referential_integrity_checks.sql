-- Orphan rows along nine foreign keys.
WITH links(child_table, child_column, parent) AS (
    VALUES ('opportunities', 'account_id', 'crm_accounts'), ('touchpoints', 'opportunity_id', 'opportunities'),
           ('revenue_source', 'opportunity_id', 'opportunities'), ('marketing_events', 'campaign_id', 'dim_campaigns'),
           ('daily_delivery', 'campaign_id', 'dim_campaigns'), ('ad_log', 'advertiser_id', 'kind account'),
           ('ad_log', 'line_item_id', 'kind line_item'), ('ad_log', 'campaign_id', 'kind campaign'),
           ('ad_log', 'nativead_id', 'kind creative')
), children(child_table, child_column, key) AS (
    SELECT 'opportunities', 'account_id', account_id FROM opportunities
    UNION ALL SELECT 'touchpoints', 'opportunity_id', opportunity_id FROM touchpoints
    UNION ALL SELECT 'revenue_source', 'opportunity_id', opportunity_id FROM revenue_source
    UNION ALL SELECT 'marketing_events', 'campaign_id', campaign_id FROM marketing_events
    UNION ALL SELECT 'daily_delivery', 'campaign_id', campaign_id FROM daily_delivery
    UNION ALL SELECT 'ad_log', unnest(['advertiser_id', 'line_item_id', 'campaign_id', 'nativead_id']),
                     unnest([advertiser_id, line_item_id, campaign_id, nativead_id])::VARCHAR FROM ad_log
), parents(parent, key) AS (
    SELECT 'crm_accounts', account_id FROM crm_accounts
    UNION SELECT 'opportunities', opportunity_id FROM opportunities
    UNION SELECT 'dim_campaigns', campaign_id FROM dim_campaigns
    UNION SELECT 'kind ' || kind, entity_id::VARCHAR FROM ad_entities
)
SELECT l.child_table, l.child_column, count(c.child_table) AS child_rows,
       child_rows - count(p.key) AS failed_rows, child_rows - count(c.key) AS null_key_rows,
       count(DISTINCT c.key) FILTER (p.key IS NULL) AS missing_keys, if(failed_rows = 0, 'pass', 'fail') AS status
FROM links l
LEFT JOIN children c ON c.child_table = l.child_table AND c.child_column = l.child_column
LEFT JOIN parents p ON p.parent = l.parent AND p.key = c.key
GROUP BY l.child_table, l.child_column
