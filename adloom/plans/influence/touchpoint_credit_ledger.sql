-- Valid touches in sequence, with their credit under four models.
-- uses: matched_touches
WITH kept AS (
    SELECT * FROM matched_touches WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY opportunity_id, campaign_id, channel, touch_date ORDER BY touchpoint_id) = 1
)
SELECT touchpoint_id, opportunity_id, campaign_id, campaign_type, channel, touch_date,
       row_number() OVER (PARTITION BY opportunity_id ORDER BY touch_date NULLS LAST, touchpoint_id) AS touch_sequence,
       count(*) OVER (PARTITION BY opportunity_id) AS touch_count,
       (coalesce(close_date, DATE '2025-09-09') - touch_date)::INT AS days_before_close,
       CASE WHEN touch_count <= 2 THEN 1 / touch_count WHEN touch_sequence IN (1, touch_count) THEN 0.4
            ELSE 0.2 / (touch_count - 2) END AS position_weight,
       if(touch_sequence = 1, amount, 0) AS first_touch_influence,
       if(touch_sequence = touch_count, amount, 0) AS last_touch_influence,
       amount / touch_count AS even_touch_influence, amount * position_weight AS weighted_influence
FROM kept
