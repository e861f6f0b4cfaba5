-- Conversions on days for which their campaign has no delivery row.
-- uses: daily_conversions
WITH lost AS (
    SELECT campaign_id, activity_date AS conversion_date, deduped_conversion_count AS conversion_count,
           deduped_conversion_value AS conversion_value,
           (SELECT max(activity_date) FROM daily_delivery d
            WHERE d.campaign_id = c.campaign_id AND d.activity_date < c.activity_date) AS last_delivery_date
    FROM daily_conversions c
    WHERE NOT EXISTS (FROM daily_delivery d WHERE d.campaign_id = c.campaign_id AND d.activity_date = c.activity_date)
)
SELECT *, (conversion_date - last_delivery_date)::INT AS days_since_delivery FROM lost
