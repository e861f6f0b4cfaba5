-- Click and conversion rates by exposure number.
-- uses: user_impressions
WITH numbered AS (
    SELECT advertiser_id, auction_id,
           row_number() OVER (PARTITION BY advertiser_id, line_item_id, uniq_imp_id
                              ORDER BY min(request_time), auction_id) AS number
    FROM user_impressions GROUP BY advertiser_id, line_item_id, uniq_imp_id, auction_id
), outcomes AS (
    SELECT *, auction_id IN (SELECT auction_id FROM ad_log WHERE has_click = 1) AS click,
           auction_id IN (SELECT auction_id FROM ad_log WHERE has_conv = 1) AS conversion
    FROM numbered
)
SELECT advertiser_id, least(number, 50)::INT AS exposure_number, count(*) AS exposures,
       count(*) FILTER (click) AS clicked, count(*) FILTER (conversion) AS converted,
       avg(click::INT) AS click_rate, avg(conversion::INT) AS conversion_rate
FROM outcomes GROUP BY ALL
