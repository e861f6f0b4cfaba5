-- Each campaign-day's share of the budget spent against the share of the flight elapsed.
-- uses: campaign_day_delivery
SELECT activity_date, d.campaign_id,
       (sum(media_cost::DECIMAL(28, 9)) OVER (PARTITION BY d.campaign_id ORDER BY activity_date))::DOUBLE
           AS cumulative_media_cost,
       if(end_date - start_date IS NULL, NULL, greatest(end_date - start_date + 1, 1))::INT AS flight_days,
       if(flight_days IS NULL, NULL, greatest(least(activity_date, end_date) - start_date + 1, 0))::INT AS elapsed_days,
       elapsed_days / flight_days AS expected_budget_progress,
       cumulative_media_cost / nullif(if(isnan(budget_amount), NULL, budget_amount), 0) AS actual_budget_progress,
       abs(actual_budget_progress - expected_budget_progress) > 0.2 AS has_budget_pacing_gap
FROM campaign_day_delivery d LEFT JOIN dim_campaigns c ON c.campaign_id = d.campaign_id AND is_deleted IS NOT TRUE
