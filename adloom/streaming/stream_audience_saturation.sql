-- Each line item's reach and heavily exposed users over the whole log.
-- uses: user_impressions
WITH users AS (
    SELECT advertiser_id, line_item_id, uniq_imp_id, sum(has_won) AS imps, max(request_time) AS last_seen
    FROM user_impressions GROUP BY ALL
)
SELECT advertiser_id, line_item_id, count(*) AS reach, sum(imps)::BIGINT AS impressions, avg(imps) AS avg_imp_per_user,
       count(*) FILTER (imps >= 5) AS reach_5_plus, count(*) FILTER (imps >= 10) AS reach_10_plus,
       count(*) FILTER (imps >= 20) AS reach_20_plus, count(*) FILTER (imps >= 50) AS reach_50_plus,
       max(last_seen) AS last_impression_at
FROM users GROUP BY ALL
