-- The audit's counts and largest gaps per day.
-- uses: advertiser_reconciliation
SELECT audit_date, count(*) AS audited_rows, count(*) FILTER (automation_flag) AS flagged_rows,
       count(*) FILTER (stats_missing) AS missing_stats_rows, bool_or(automation_flag) AS any_flag,
       max(abs(cost_pct)) AS max_cost_pct, max(abs(clicks_diff)) AS max_clicks_diff,
       max(abs(conv_diff)) AS max_conv_diff, max(abs(ltconv_diff)) AS max_ltconv_diff
FROM advertiser_reconciliation GROUP BY ALL
