-- Users with more than 20 exposures to a line item.
-- uses: user_impressions
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY advertiser_id, line_item_id, uniq_imp_id
                                 ORDER BY request_time, coalesce(cost, 0)) AS number
    FROM user_impressions
)
SELECT advertiser_id, line_item_id, uniq_imp_id, count(*) AS exposures,
       min(request_time) FILTER (number = 20) AS cap_reached_at, max(request_time) AS last_seen_at,
       coalesce(sum(cost), 0) / 1e6 AS total_cost, coalesce(sum(cost) FILTER (number > 20), 0) / 1e6 AS excess_cost
FROM numbered GROUP BY ALL HAVING count(*) > 20
