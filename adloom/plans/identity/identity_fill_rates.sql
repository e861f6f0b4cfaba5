-- How many of each account's deliverable events pass each hop.
-- uses: stitched_log
SELECT advertiser_id, count(*) AS total_rows,
       count(*) FILTER (match_source = 'request_duid_sha256') AS matched_by_request,
       count(*) FILTER (match_source = 'most_associated_duid_sha256') AS matched_by_associated,
       count(*) - count(person_id) AS rows_without_person, count(partner_id) AS rows_with_partner,
       count(person_id) / count(*) AS person_fill_rate, count(partner_id) / count(*) AS partner_fill_rate,
       count(partner_id) * 2 >= count(*) AS meets_target
FROM stitched_log WHERE 1 IN (has_won, has_click, has_conv) GROUP BY ALL
