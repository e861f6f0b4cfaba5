-- Faulty touches with their most serious issue.
-- uses: matched_touches
SELECT touchpoint_id, opportunity_id, account_id, campaign_id, campaign_type, channel, touch_date,
       CASE WHEN touch_date > close_date THEN 'touch_after_close'
            WHEN touch_date IS NULL THEN 'missing_touch_date'
            WHEN campaign_type = 'Unknown' THEN 'missing_campaign_type'
            WHEN deal_account_id IS NOT NULL AND account_id IS DISTINCT FROM deal_account_id THEN 'account_mismatch'
            WHEN deal_account_id IS NULL THEN 'opportunity_not_found'
            WHEN count(*) OVER (PARTITION BY opportunity_id, account_id, campaign_id, channel, touch_date) > 1
                THEN 'duplicate_touchpoint' END AS issue_type
FROM matched_touches QUALIFY issue_type IS NOT NULL
