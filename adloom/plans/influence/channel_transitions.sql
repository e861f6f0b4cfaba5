-- The steps of all opportunities' paths, and each step's share of those that leave its source.
-- uses: touchpoint_credit_ledger current_opportunities
WITH paths AS (
    SELECT list('channel:' || channel ORDER BY touch_sequence) AS channels,
           if(stage_name = 'Closed Won', 'win', 'loss') AS ending
    FROM touchpoint_credit_ledger JOIN current_opportunities USING (opportunity_id) GROUP BY opportunity_id, stage_name
), moves AS (
    SELECT unnest(['start'] || channels) AS source, unnest(channels || [ending]) AS target FROM paths
)
SELECT source, target, count(*) AS steps, count(*) / sum(count(*)) OVER (PARTITION BY source) AS probability
FROM moves GROUP BY source, target
