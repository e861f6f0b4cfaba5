-- Each line item's reach on and up to each of its dates.
-- uses: user_impressions
SELECT advertiser_id, line_item_id, day AS local_date,
       (sum(has_won) FILTER (i.local_date = day))::BIGINT AS impressions,
       count(DISTINCT uniq_imp_id) FILTER (i.local_date = day) AS daily_reach,
       count(DISTINCT uniq_imp_id) - count(DISTINCT uniq_imp_id) FILTER (i.local_date < day) AS new_users,
       count(DISTINCT uniq_imp_id) AS cumulative_reach, sum(has_won)::BIGINT AS cumulative_impressions,
       sum(has_won) / count(DISTINCT uniq_imp_id) AS cumulative_frequency
FROM (SELECT DISTINCT advertiser_id, line_item_id, local_date AS day FROM user_impressions)
JOIN user_impressions i USING (advertiser_id, line_item_id)
WHERE i.local_date <= day GROUP BY ALL
