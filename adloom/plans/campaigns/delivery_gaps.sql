-- Runs of due days without impressions.
-- uses: campaign_day_delivery
WITH due AS (
    SELECT campaign_id, least(end_date, DATE '2025-09-08') AS last_due,
           unnest(generate_series(start_date, least(end_date, DATE '2025-09-08'), INTERVAL 1 DAY))::DATE
               AS activity_date
    FROM dim_campaigns WHERE is_deleted IS NOT TRUE AND start_date IS NOT NULL AND end_date IS NOT NULL
), dark AS (
    SELECT *, activity_date - (row_number() OVER (PARTITION BY campaign_id ORDER BY activity_date))::INT AS run
    FROM due ANTI JOIN (FROM campaign_day_delivery WHERE impressions > 0) USING (campaign_id, activity_date)
)
SELECT campaign_id, min(activity_date) AS gap_start, max(activity_date) AS gap_end, count(*)::INT AS gap_days,
       bool_or(activity_date = last_due) AS is_trailing
FROM dark GROUP BY campaign_id, run
