-- Every impression, click and conversion with its person and partner id.
-- uses: stitched_log
SELECT auction_id, request_time, advertiser_id, person_id, match_source, partner_id
FROM stitched_log WHERE 1 IN (has_won, has_click, has_conv)
