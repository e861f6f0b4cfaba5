-- Impressions and spend beyond five frequency caps.
-- uses: user_impressions
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY advertiser_id, line_item_id, uniq_imp_id
                                 ORDER BY request_time, coalesce(cost, 0)) AS number
    FROM user_impressions
)
SELECT advertiser_id, line_item_id, cap, count(DISTINCT uniq_imp_id) FILTER (number > cap) AS capped_users,
       count(*) FILTER (number > cap) AS saved_impressions, saved_impressions / count(*) AS saved_share,
       coalesce(sum(cost) FILTER (number > cap), 0) / 1e6 AS saved_cost
FROM (SELECT *, unnest([3, 5, 10, 20, 50]) AS cap FROM numbered)
GROUP BY advertiser_id, line_item_id, cap
