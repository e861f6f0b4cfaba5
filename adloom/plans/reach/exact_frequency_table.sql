-- Users at each exposure count per line item and week.
-- uses: user_impressions
WITH users AS (
    SELECT advertiser_id, line_item_id, week_start, uniq_imp_id, sum(has_won)::BIGINT AS imps
    FROM user_impressions GROUP BY ALL
)
SELECT advertiser_id, line_item_id, week_start, count(*) AS reach, avg(imps) AS avg_imp_per_user,
       sum(imps)::BIGINT AS impressions, map_keys(histogram(imps)) AS exposure_counts,
       map_values(histogram(imps))::BIGINT[] AS user_counts
FROM users GROUP BY ALL
