-- Users that two line items of an account have in common.
-- uses: user_impressions
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY advertiser_id, line_item_id) AS reach
    FROM (SELECT DISTINCT advertiser_id, line_item_id, uniq_imp_id FROM user_impressions)
)
SELECT advertiser_id, a.line_item_id AS line_item_a, b.line_item_id AS line_item_b, a.reach AS reach_a,
       b.reach AS reach_b,
       count(*) AS shared_users, a.reach + b.reach - count(*) AS combined_reach,
       count(*) / combined_reach AS overlap_share
FROM members a JOIN members b USING (advertiser_id, uniq_imp_id)
WHERE a.line_item_id < b.line_item_id GROUP BY 1, 2, 3, 4, 5
