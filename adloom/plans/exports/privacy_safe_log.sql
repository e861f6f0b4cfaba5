-- The log under the privacy policy.
-- uses: restricted_log
SELECT * EXCLUDE (device_ifa, bid_price, win_price, margin, conv_order_id, email_recipient_address, device_geo_lat,
                  device_geo_long, by_country, by_network, by_dnt, restricted, geo_restricted, short_zipcode)
         REPLACE (short_zipcode AS zipcode, if(restricted, NULL, device_id) AS device_id,
                  if(restricted, NULL, last_ip) AS last_ip, if(restricted, NULL, user_agent) AS user_agent,
                  CASE WHEN 1 IN (has_conv, has_ltconv, has_s_ltconv, has_secondary_conversion,
                                  line_item_has_secondary_conversion_deduped,
                                  advertiser_has_secondary_conversion_deduped) THEN ip_address_sha256
                       WHEN NOT restricted THEN ip_address END AS ip_address)
FROM restricted_log
