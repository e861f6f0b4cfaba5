-- Each account's line items, ranked by rows per user.
WITH totals AS (
    SELECT advertiser_id, l.line_item_id, name AS line_item_name, count(DISTINCT uniq_imp_id) AS reach,
           sum(has_won)::BIGINT AS impressions, count(*) / nullif(count(DISTINCT uniq_imp_id), 0) AS frequency,
           min(timezone('US/Eastern', timezone('UTC', request_time)))::DATE AS first_date,
           max(timezone('US/Eastern', timezone('UTC', request_time)))::DATE AS last_date
    FROM ad_log l LEFT JOIN ad_entities ON kind = 'line_item' AND entity_id = l.line_item_id AND user_id = advertiser_id
    WHERE has_won > 0 AND l.line_item_id IS NOT NULL GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY advertiser_id ORDER BY frequency DESC NULLS LAST, line_item_id))::INT
              AS frequency_rank
FROM totals
