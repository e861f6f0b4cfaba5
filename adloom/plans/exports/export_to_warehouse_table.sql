-- The log with each time-like column in one format, if more than 70% of its values parse.
WITH shapes AS (
    SELECT *, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]' AS shape,
           epoch_us(TIMESTAMP '1678-01-01') AS low, epoch_us(TIMESTAMP '2262-01-01') - 1 AS high,
           coalesce(stats_imp_time, 0) AS imp, coalesce(stats_click_time, 0) AS click
    FROM ad_log
), parsed AS (
    SELECT *,
           if(regexp_full_match(local_visit_timestamp, shape), try_cast(local_visit_timestamp AS TIMESTAMP), NULL)
               AS visit_at,
           if(regexp_full_match(email_event_timestamp, shape), try_cast(email_event_timestamp AS TIMESTAMP), NULL)
               AS email_at,
           make_timestamp(if(imp BETWEEN low AND high, imp, NULL)) AS imp_at,
           make_timestamp(if(click BETWEEN low AND high, click, NULL)) AS click_at
    FROM shapes
)
SELECT auction_id, advertiser_id, strftime(request_time, '%Y-%m-%d %H:%M:%S') AS request_time,
       if(count(visit_at) OVER () * 10 > count(*) OVER () * 7, strftime(visit_at, '%Y-%m-%d %H:%M:%S'),
          local_visit_timestamp) AS local_visit_timestamp,
       if(count(email_at) OVER () * 10 > count(*) OVER () * 7, strftime(email_at, '%Y-%m-%d %H:%M:%S'),
          email_event_timestamp) AS email_event_timestamp,
       if(count(imp_at) OVER () * 10 > count(*) OVER () * 7, strftime(imp_at, '%Y-%m-%d %H:%M:%S'), imp::VARCHAR)
           AS stats_imp_time,
       if(count(click_at) OVER () * 10 > count(*) OVER () * 7, strftime(click_at, '%Y-%m-%d %H:%M:%S'), click::VARCHAR)
           AS stats_click_time,
       coalesce(try_cast(if(regexp_full_match(total_time_on_site, '-?[0-9]+(\.[0-9]+)?'), total_time_on_site, NULL)
                         AS DOUBLE), 0) AS total_time_on_site,
       coalesce(cost, 0) / 1e6 AS cost
FROM parsed
