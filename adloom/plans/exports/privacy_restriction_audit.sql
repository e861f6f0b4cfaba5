-- Restricted rows per account and reason.
-- uses: restricted_log
SELECT advertiser_id, count(*) AS total_rows, count(*) FILTER (by_country) AS country_rows,
       count(*) FILTER (by_network) AS network_rows, count(*) FILTER (by_dnt) AS dnt_rows,
       count(*) FILTER (restricted) AS restricted_rows, count(*) FILTER (geo_restricted) AS geo_masked_rows,
       avg(restricted::INT) AS restricted_share, coalesce(sum(cost) FILTER (restricted), 0) / 1e6 AS restricted_cost
FROM restricted_log GROUP BY ALL
