-- Clean attributes for every campaign id in the warehouse.
WITH ids AS (
    SELECT campaign_id FROM dim_campaigns
    UNION SELECT campaign_id FROM daily_delivery
    UNION SELECT campaign_id FROM marketing_events
)
SELECT ids.campaign_id, d.campaign_id IS NOT NULL AS is_known,
       coalesce(trim(campaign_name, ' '), if(is_known, 'Unnamed Campaign', 'Unknown Campaign')) AS campaign_name,
       coalesce(trim(account_id, ' '), 'No Account') AS account_id, coalesce(trim(channel, ' '), 'Unknown') AS channel,
       coalesce(trim(campaign_type, ' '), 'Unknown') AS campaign_type,
       coalesce(trim(status, ' '), 'Unknown') AS campaign_status,
       coalesce(trim(primary_goal, ' '), 'No Goal') AS primary_goal,
       if(isnan(primary_goal_amount), NULL, primary_goal_amount) AS primary_goal_amount,
       if(is_known, coalesce(if(isnan(budget_amount), NULL, budget_amount), 0), NULL) AS budget_amount,
       start_date AS campaign_start_date, end_date AS campaign_end_date
FROM ids LEFT JOIN dim_campaigns d ON d.campaign_id = ids.campaign_id AND is_deleted IS NOT TRUE
