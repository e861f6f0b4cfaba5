-- Users per line item and exact number of impressions.
-- uses: user_impressions
SELECT advertiser_id, line_item_id, imps, count(*) AS user_count
FROM (SELECT advertiser_id, line_item_id, uniq_imp_id, sum(has_won)::BIGINT AS imps FROM user_impressions GROUP BY ALL)
GROUP BY ALL
