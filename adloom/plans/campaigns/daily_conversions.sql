-- The conversion path model per campaign and day.
-- uses: conversion_paths
SELECT conversion_date AS activity_date, campaign_id, count(DISTINCT conversion_event_id) AS deduped_conversion_count,
       sum(conversion_value) AS deduped_conversion_value,
       avg(hours_from_first_impression_to_conversion) AS avg_hours_from_first_impression_to_conversion,
       count(*) FILTER (conversion_path_type = 'Click path') AS click_path_conversion_count,
       count(*) FILTER (conversion_path_type = 'View path') AS view_path_conversion_count
FROM conversion_paths GROUP BY ALL
