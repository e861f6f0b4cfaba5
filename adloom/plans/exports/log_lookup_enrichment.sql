-- Log rows with the names of their codes.
-- uses: named_log
SELECT auction_id, request_time, advertiser_id, matched_cseg_and_rt, audience, dma, dma_name, conv_tracker_id,
       conversion_name, network_id, network_name, shown_deal_id AS deal_id, deal_name
FROM named_log
