-- Frequency buckets over the seven dates before the newest one.
-- uses: user_impressions
WITH users AS (
    SELECT advertiser_id, line_item_id, window_end, uniq_imp_id, sum(has_won) AS imps
    FROM (SELECT *, max(local_date) OVER () AS window_end FROM user_impressions)
    WHERE window_end - local_date BETWEEN 1 AND 7 GROUP BY ALL
), line_items AS (
    SELECT advertiser_id, line_item_id, window_end, count(*) AS reach, avg(imps) AS avg_imp_per_user,
           sum(imps)::BIGINT AS impressions, list(imps) AS counts
    FROM users GROUP BY ALL
)
SELECT * EXCLUDE (counts), [len([n FOR n IN counts IF n >= k]) FOR k IN range(1, 51)] AS users_at_least FROM line_items
