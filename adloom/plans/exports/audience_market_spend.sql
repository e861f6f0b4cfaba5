-- Delivery, spend and revenue per account, audience and market.
-- uses: named_log
SELECT advertiser_id, audience, dma_name, coalesce(sum(has_won), 0)::BIGINT AS impressions,
       coalesce(sum(has_click), 0)::BIGINT AS clicks, coalesce(sum(has_conv), 0)::BIGINT AS conversions,
       coalesce(sum(cost), 0) / 1e6 AS cost, coalesce(sum(campaign_conversion_revenue), 0) / 1e6 AS revenue,
       coalesce(sum(campaign_conversion_revenue), 0) / nullif(sum(cost), 0) AS return_on_spend
FROM named_log GROUP BY ALL
