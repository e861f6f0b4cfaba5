-- Events by US Eastern hour, with coordinates where the policy allows them.
-- uses: restricted_log
SELECT auction_id, date_trunc('hour', timezone('US/Eastern', timezone('UTC', request_time))) AS request_time,
       advertiser_id, campaign_id, country, region, short_zipcode AS zipcode,
       if(geo_restricted, NULL, device_geo_lat) AS device_geo_lat,
       if(geo_restricted, NULL, device_geo_long) AS device_geo_long
FROM restricted_log
