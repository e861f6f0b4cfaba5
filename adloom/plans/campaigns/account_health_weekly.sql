-- The daily report per account and week.
-- uses: campaign_delivery_quality
SELECT account_id, date_trunc('week', activity_date)::DATE AS week_start, count(*) AS campaign_days,
       count(*) FILTER (primary_health_note = 'Looks clean') AS clean_days, count(DISTINCT campaign_id) AS campaigns,
       sum(media_cost) AS media_cost,
       coalesce(sum(media_cost) FILTER (primary_health_note <> 'Looks clean'), 0) AS flagged_media_cost,
       avg(reporting_health_score) AS avg_health_score, min(reporting_health_score) AS min_health_score,
       first(campaign_id ORDER BY reporting_health_score, activity_date, campaign_id NULLS LAST) AS worst_campaign_id,
       first(primary_health_note ORDER BY reporting_health_score, activity_date, campaign_id NULLS LAST) AS worst_note
FROM campaign_delivery_quality GROUP BY ALL
