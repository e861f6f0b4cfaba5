-- Conversion value per touching campaign under four models.
-- uses: conversion_touch_pairs
SELECT campaign_id, count(*) AS touches, count(DISTINCT source_event_id) AS conversions,
       sum(if(number = 1, value, 0)) AS first_touch_value, sum(if(number = length, value, 0)) AS last_touch_value,
       sum(value / length) AS even_touch_value,
       sum(value * CASE WHEN length <= 2 THEN 1 / length WHEN number IN (1, length) THEN 0.4
                        ELSE 0.2 / (length - 2) END) AS weighted_value
FROM conversion_touch_pairs GROUP BY ALL
