-- Each account-day as audited 25 and 73 hours after the day began.
WITH passes AS (
    SELECT request_time::DATE AS audit_date, advertiser_id,
           coalesce(sum(has_won) FILTER (received < request_time::DATE + INTERVAL 25 HOURS), 0)::BIGINT AS first_imps,
           coalesce(sum(has_won), 0)::BIGINT AS final_imps,
           coalesce(sum(cost) FILTER (received < request_time::DATE + INTERVAL 25 HOURS), 0) / 1e6 AS first_cost,
           coalesce(sum(cost), 0) / 1e6 AS final_cost
    FROM ad_log WHERE received < request_time::DATE + INTERVAL 73 HOURS GROUP BY ALL
), reported AS (
    SELECT cached_hour::DATE AS audit_date, user_id AS advertiser_id, coalesce(sum(imp), 0)::BIGINT AS stats_imps
    FROM campaign_stats GROUP BY ALL
)
SELECT *, coalesce(abs(stats_imps - first_imps) * 200 > abs(first_imps), false) AS first_flag,
       coalesce(abs(stats_imps - final_imps) * 200 > abs(final_imps), false) AS final_flag,
       CASE WHEN first_flag AND final_flag THEN 'persistent' WHEN first_flag THEN 'resolved'
            WHEN final_flag THEN 'new' ELSE 'clean' END AS outcome
FROM passes LEFT JOIN reported USING (audit_date, advertiser_id)
