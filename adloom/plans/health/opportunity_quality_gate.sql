-- Every opportunity with the row-level checks that it fails.
WITH numbered AS (
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount), row_number() OVER () AS number,
           count(*) OVER (PARTITION BY opportunity_id) AS versions
    FROM opportunities
), compared AS (
    SELECT o.*,
           bool_or(abs(coalesce(amount, 0) - coalesce(if(isnan(amount_source), 0, amount_source), 0)) > 1) AS is_off
    FROM numbered o LEFT JOIN revenue_source r ON o.opportunity_id = r.opportunity_id GROUP BY ALL
)
SELECT * EXCLUDE (number, versions, is_off, is_known),
       [name FOR name IN [
           if(opportunity_id IS NULL OR account_id IS NULL OR stage_name IS NULL OR amount IS NULL
              OR updated_at IS NULL, 'required_field_not_null', NULL),
           if(versions > 1, 'duplicate_primary_key', NULL),
           if(stage_name IN ('Prospecting', 'Discovery', 'Evaluation', 'Negotiation', 'Closed Won', 'Closed Lost'),
              NULL, 'valid_values'),
           if(is_known, NULL, 'referential_integrity'),
           if(is_off, 'revenue_reconciliation', NULL)] IF name IS NOT NULL] AS failed_checks,
       if(len(failed_checks) = 0, 'published', 'quarantined') AS disposition
FROM compared LEFT JOIN (SELECT DISTINCT account_id, true AS is_known FROM crm_accounts) USING (account_id)
