-- What the audit flags at five thresholds.
-- uses: advertiser_reconciliation
WITH trials AS (
    SELECT *, unnest([0.1, 0.25, 0.5, 1, 5])::DOUBLE AS threshold_pct FROM advertiser_reconciliation
), flags AS (
    SELECT *, (greatest(abs(cost_pct), abs(imps_pct), abs(clicks_pct), abs(conv_pct), abs(ltconv_pct)) > threshold_pct
               OR log_cost = 0 AND cost_diff <> 0 OR log_imps = 0 AND imps_diff <> 0
               OR log_clicks = 0 AND clicks_diff <> 0 OR log_conv = 0 AND conv_diff <> 0
               OR log_ltconv = 0 AND ltconv_diff <> 0) IS TRUE AS flagged
    FROM trials
)
SELECT threshold_pct, count(*) AS audited_rows, count(*) FILTER (flagged) AS flagged_rows,
       count(DISTINCT advertiser_id) FILTER (flagged) AS flagged_accounts,
       coalesce(sum(abs(cost_diff)) FILTER (NOT flagged), 0) AS unflagged_cost_gap
FROM flags GROUP BY ALL
