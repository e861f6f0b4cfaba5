-- Conversions of one campaign that another campaign touched.
-- uses: conversion_touch_pairs
WITH assists AS (
    SELECT campaign_id AS assisting_campaign_id, converting_campaign_id, source_event_id, value,
           bool_or(has_click) AS clicked, count(*) AS touches
    FROM conversion_touch_pairs WHERE campaign_id <> converting_campaign_id GROUP BY ALL
)
SELECT assisting_campaign_id, converting_campaign_id, count(*) AS assisted_conversions,
       count(*) FILTER (clicked) AS click_assisted_conversions, sum(value) AS assisted_value,
       sum(touches)::BIGINT AS touches
FROM assists GROUP BY ALL
