-- The eight campaign types and channels with the most weighted credit.
-- uses: campaign_influence_report
SELECT (row_number() OVER (ORDER BY round(weighted_amount, 2) DESC, campaign_type, channel))::INT AS place,
       campaign_type, channel, campaign_type || ' (' || channel || ')' AS label, weighted_amount,
       if(max(weighted_amount) OVER () > 0, weighted_amount / max(weighted_amount) OVER (), 0) AS share_of_max
FROM campaign_influence_report QUALIFY place <= 8
