-- The true reach per week, month and in total, which the daily sketches estimate.
-- uses: user_impressions
WITH periods AS (
    SELECT *, unnest(['week', 'month', 'total']) AS period_type,
           unnest([week_start, date_trunc('month', local_date)::DATE, first_date]) AS period_start
    FROM (SELECT *, min(local_date) OVER (PARTITION BY advertiser_id, line_item_id) AS first_date FROM user_impressions)
)
SELECT advertiser_id, line_item_id, period_type, period_start, sum(has_won)::BIGINT AS impressions,
       count(DISTINCT uniq_imp_id) AS reach
FROM periods GROUP BY ALL
