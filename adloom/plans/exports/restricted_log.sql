-- The log with the reasons for which the privacy policy restricts each row.
SELECT *,
       coalesce(country, '') NOT IN string_split(
           'in us pk ng bd de gb fr it ke es sa pe my au cl nl cz pt se ae ch lb sg no nz kw jm bn ca', ' ')
               AS by_country,
       network_id IS NOT DISTINCT FROM 211 AS by_network, device_dnt IS NOT DISTINCT FROM 1 AS by_dnt,
       by_country OR by_network OR by_dnt AS restricted,
       restricted OR country = 'us' AND coalesce(region, '') IN ('ct', 'va', '') AS geo_restricted,
       CASE country WHEN 'us' THEN left(zipcode, 5) WHEN 'ca' THEN left(zipcode, 3) ELSE zipcode END AS short_zipcode
FROM ad_log
