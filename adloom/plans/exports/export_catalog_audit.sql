-- Each log column's place in the catalog, and what the privacy policy does to its values.
-- uses: restricted_log
WITH flagged AS (
    SELECT *, coalesce(1 IN (has_conv, has_ltconv, has_s_ltconv, has_secondary_conversion,
                             line_item_has_secondary_conversion_deduped,
                             advertiser_has_secondary_conversion_deduped), false) AS converted
    FROM restricted_log
), masks AS (
    SELECT unnest(['ip_address', 'device_id', 'last_ip', 'user_agent', 'zipcode']) AS column_name,
           unnest([ip_address, device_id, last_ip, user_agent, zipcode]) AS stored,
           unnest([if(converted, ip_address_sha256, if(restricted, NULL, ip_address)), if(restricted, NULL, device_id),
                   if(restricted, NULL, last_ip), if(restricted, NULL, user_agent), short_zipcode]) AS shown
    FROM flagged
), effects AS (
    SELECT column_name, count(stored) FILTER (shown IS NULL) AS blanked, count(*) FILTER (shown <> stored) AS altered
    FROM masks GROUP BY column_name
), counts AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM ad_log) ON COLUMNS(*) INTO NAME column_name VALUE stored_values
)
SELECT column_name,
       CASE WHEN column_name = 'shard' THEN 'undeclared'
            WHEN regexp_matches(column_name, 'has_|cost|revenue|margin|price|^stats_|time_on_site') THEN 'metric'
            ELSE 'dimension' END AS catalog_role,
       CASE WHEN column_name = 'shard' THEN 'unlisted'
            WHEN column_name IN ('device_ifa', 'bid_price', 'win_price', 'margin', 'conv_order_id',
                                 'email_recipient_address', 'device_geo_lat', 'device_geo_long') THEN 'denied'
            WHEN column_name IN ('ip_address', 'device_id', 'last_ip', 'user_agent', 'zipcode') THEN 'masked'
            ELSE 'open' END AS treatment,
       stored_values,
       if(treatment IN ('unlisted', 'denied'), stored_values, coalesce(blanked, 0)) AS withheld_values,
       coalesce(altered, 0) AS altered_values, stored_values - withheld_values - altered_values AS released_values
FROM counts LEFT JOIN effects USING (column_name)
