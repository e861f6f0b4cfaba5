-- Each campaign's reach, impressions and dates.
SELECT advertiser_id, campaign_id, count(DISTINCT uniq_imp_id) AS reach, sum(has_won)::BIGINT AS impressions,
       count(*) / nullif(count(DISTINCT uniq_imp_id), 0) AS frequency,
       min(timezone('US/Eastern', timezone('UTC', request_time)))::DATE AS first_date,
       max(timezone('US/Eastern', timezone('UTC', request_time)))::DATE AS last_date
FROM ad_log WHERE has_won > 0 AND campaign_id IS NOT NULL GROUP BY ALL
