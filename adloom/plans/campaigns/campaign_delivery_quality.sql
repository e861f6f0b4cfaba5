-- The daily campaign report, without the time of the build.
-- uses: campaign_day_delivery campaign_attributes budget_pacing daily_conversions
WITH report AS (
    SELECT d.activity_date, a.* EXCLUDE (is_known), impressions, clicks, platform_conversions,
           coalesce(c.deduped_conversion_count, 0) AS deduped_conversion_count,
           coalesce(c.deduped_conversion_value, 0) AS deduped_conversion_value,
           reach_count, average_frequency, media_cost, cumulative_media_cost, click_through_rate,
           coalesce(c.deduped_conversion_count, 0) / nullif(clicks, 0) AS click_to_conversion_rate,
           media_cost / c.deduped_conversion_count AS cost_per_deduped_conversion,
           expected_budget_progress, actual_budget_progress, avg_hours_from_first_impression_to_conversion,
           coalesce(click_path_conversion_count, 0) AS click_path_conversion_count,
           coalesce(view_path_conversion_count, 0) AS view_path_conversion_count,
           line_item_count, supply_inventory_type_list, device_type_list,
           primary_goal = 'No Goal' AS has_missing_primary_goal,
           impressions > 0 AND media_cost = 0 AS has_delivery_without_spend,
           impressions = 0 AND media_cost > 0 AS has_spend_without_delivery,
           click_through_rate > 0.3 AS has_unusually_high_click_through_rate,
           platform_conversions <> coalesce(c.deduped_conversion_count, 0) AS has_conversion_count_gap,
           has_budget_pacing_gap,
           [has_missing_primary_goal, has_delivery_without_spend, has_spend_without_delivery, has_conversion_count_gap,
            has_budget_pacing_gap IS TRUE, has_unusually_high_click_through_rate IS TRUE] AS flags
    FROM campaign_day_delivery d
    JOIN campaign_attributes a ON a.campaign_id IS NOT DISTINCT FROM d.campaign_id
    JOIN budget_pacing p ON p.campaign_id IS NOT DISTINCT FROM d.campaign_id AND p.activity_date = d.activity_date
    LEFT JOIN daily_conversions c ON c.campaign_id = d.campaign_id AND c.activity_date = d.activity_date
)
SELECT * EXCLUDE (flags),
       (100 - coalesce(list_sum(list_where([20, 20, 20, 15, 15, 10], flags)), 0))::INT AS reporting_health_score,
       coalesce(['Missing goal', 'Delivery without spend', 'Spend without delivery', 'Conversion count gap',
                 'Budget pacing gap', 'Rate outlier'][list_position(flags, true)], 'Looks clean')
                     AS primary_health_note,
       coalesce(list_position(flags, true), 999) AS primary_health_note_sort
FROM report
