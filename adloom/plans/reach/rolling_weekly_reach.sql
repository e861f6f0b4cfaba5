-- Each line item's reach over the seven days up to each of its dates.
-- uses: user_impressions
WITH users AS (
    SELECT advertiser_id, line_item_id, day, uniq_imp_id, sum(has_won) AS imps
    FROM (SELECT DISTINCT advertiser_id, line_item_id, local_date AS day FROM user_impressions)
    JOIN user_impressions USING (advertiser_id, line_item_id)
    WHERE day - local_date BETWEEN 0 AND 6 GROUP BY ALL
)
SELECT advertiser_id, line_item_id, day AS local_date, count(*) AS reach, sum(imps)::BIGINT AS impressions,
       avg(imps) AS avg_imp_per_user, count(*) FILTER (imps >= 5) AS reach_5_plus,
       count(*) FILTER (imps >= 10) AS reach_10_plus, count(*) FILTER (imps >= 20) AS reach_20_plus
FROM users GROUP BY ALL
