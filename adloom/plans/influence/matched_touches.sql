-- Cleaned touches beside their opportunity, if they have one.
-- uses: current_opportunities
WITH cleaned AS (
    SELECT * REPLACE (coalesce(campaign_type, 'Unknown') AS campaign_type, coalesce(channel, 'Unknown') AS channel,
                      if(try_cast(touch_date AS DATE)::VARCHAR = touch_date AND len(touch_date) = 10,
                         try_cast(touch_date AS DATE), NULL) AS touch_date)
    FROM touchpoints
)
SELECT t.*, o.account_id AS deal_account_id, close_date, coalesce(amount, 0) AS amount,
       coalesce(t.account_id = o.account_id AND (close_date IS NULL OR touch_date <= close_date), false) AS is_valid
FROM cleaned t LEFT JOIN current_opportunities o ON o.opportunity_id = t.opportunity_id
