-- Conversions per channel, path type and latency bucket.
-- uses: conversion_paths
SELECT channel, conversion_path_type, impression_to_conversion_bucket, count(*) AS conversions,
       sum(conversion_value) AS conversion_value, avg(impression_touch_count) AS avg_impression_touches,
       avg(click_touch_count) AS avg_click_touches, avg(hours_from_first_impression_to_conversion) AS avg_hours,
       median(hours_from_first_impression_to_conversion) AS median_hours,
       count(*) / sum(count(*)) OVER (PARTITION BY channel) AS share_of_channel
FROM conversion_paths GROUP BY 1, 2, 3
