-- The sixteen CRM checks and their score, without the free-text detail.
-- uses: revenue_mismatches
WITH keyed AS (
    SELECT 'crm_accounts' AS table_name, account_id AS key, updated_at FROM crm_accounts
    UNION ALL SELECT 'opportunities', opportunity_id, updated_at FROM opportunities
), keys(table_name, column_name) AS (
    VALUES ('crm_accounts', 'account_id'), ('opportunities', 'opportunity_id')
), days AS (
    SELECT updated_at::DATE AS day, count(*) AS rows, lag(count(*)) OVER (ORDER BY day) AS previous
    FROM opportunities WHERE updated_at IS NOT NULL GROUP BY day ORDER BY day DESC LIMIT 1
), counted(check_name, table_name, column_name, failed_rows) AS (
    SELECT 'required_field_not_null', 'crm_accounts', unnest(['account_id', 'account_name', 'segment', 'updated_at']),
           count(*) - unnest([count(account_id), count(account_name), count(segment), count(updated_at)])
    FROM crm_accounts
    UNION ALL
    SELECT 'required_field_not_null', 'opportunities',
           unnest(['opportunity_id', 'account_id', 'stage_name', 'amount', 'updated_at']),
           count(*) - unnest([count(opportunity_id), count(account_id), count(stage_name),
                              count(if(isnan(amount), NULL, amount)), count(updated_at)])
    FROM opportunities
    UNION ALL
    SELECT 'duplicate_primary_key', table_name, column_name, count(*) FILTER (copies > 1)
    FROM keys LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY table_name, key) AS copies FROM keyed) USING (table_name)
    GROUP BY ALL
    UNION ALL
    SELECT 'valid_values', 'opportunities', 'stage_name', count(*) FROM opportunities
    WHERE coalesce(stage_name, '') NOT IN ('Prospecting', 'Discovery', 'Evaluation', 'Negotiation', 'Closed Won',
                                           'Closed Lost')
    UNION ALL
    SELECT 'revenue_reconciliation', 'opportunities', 'amount', count(*) FROM revenue_mismatches
    UNION ALL
    SELECT 'row_count_drop', 'opportunities', 'updated_at', coalesce(max(rows), 0) FROM days
               WHERE rows * 5 < previous * 4
), results AS (
    SELECT *, failed_rows > 0 AS failed FROM counted
    UNION ALL BY NAME
    SELECT 'freshness' AS check_name, table_name, 'updated_at' AS column_name,
           coalesce(DATE '2025-09-09' - max(updated_at)::DATE > 2, true) AS failed,
           if(failed, count(keyed.table_name), 0) AS failed_rows
    FROM keys LEFT JOIN keyed USING (table_name) GROUP BY table_name
)
SELECT check_name, table_name, column_name, if(failed, 'fail', 'pass') AS status, failed_rows,
       round_even(100 * avg((NOT failed)::INT) OVER (), 1) AS health_score
FROM results
