-- Users at each exposure count per line item and window.
-- uses: window_users
SELECT advertiser_id, line_item_id, window_label, count(*) AS reach, avg(imps) AS avg_imp_per_user,
       sum(imps)::BIGINT AS impressions, map_keys(histogram(imps)) AS exposure_counts,
       map_values(histogram(imps))::BIGINT[] AS user_counts
FROM window_users GROUP BY ALL
