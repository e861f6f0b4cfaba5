-- Reach and cost of every entity at five levels.
WITH levels AS (
    SELECT *, unnest(['account', 'sub_advertiser', 'line_item', 'campaign', 'creative']) AS entity_level,
           unnest([advertiser_id, sub_advertiser_id, line_item_id, campaign_id, nativead_id]) AS entity_id
    FROM ad_log WHERE has_won > 0 AND uniq_imp_id IS NOT NULL
)
SELECT advertiser_id, entity_level, entity_id, count(DISTINCT uniq_imp_id) AS reach,
       sum(has_won)::BIGINT AS impressions,
       coalesce(sum(cost), 0) / 1e6 AS cost, impressions / reach AS avg_imp_per_user,
       coalesce(sum(cost), 0) / 1e6 / reach AS cost_per_user
FROM levels WHERE entity_id IS NOT NULL GROUP BY advertiser_id, entity_level, entity_id
