-- Primary keys that occur more than once.
WITH keys(table_name, key_value, row_count, versions) AS (
    SELECT 'crm_accounts', account_id, count(*), count(DISTINCT t) FROM crm_accounts t GROUP BY ALL
    UNION ALL SELECT 'opportunities', opportunity_id, count(*), count(DISTINCT t) FROM opportunities t GROUP BY ALL
    UNION ALL SELECT 'revenue_source', opportunity_id, count(*), count(DISTINCT t) FROM revenue_source t GROUP BY ALL
    UNION ALL SELECT 'marketing_events', event_id, count(*), count(DISTINCT t) FROM marketing_events t GROUP BY ALL
)
SELECT *, versions > 1 AS is_conflict FROM keys WHERE row_count > 1
