-- Credit per campaign type and channel.
-- uses: touchpoint_credit_ledger
SELECT campaign_type, channel, count(*) AS touchpoints, count(DISTINCT opportunity_id) AS opportunities,
       sum(first_touch_influence) AS first_touch_amount, sum(last_touch_influence) AS last_touch_amount,
       sum(even_touch_influence) AS even_touch_amount, sum(weighted_influence) AS weighted_amount
FROM touchpoint_credit_ledger GROUP BY ALL
