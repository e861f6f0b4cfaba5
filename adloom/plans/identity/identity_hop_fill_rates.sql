-- How many deliverable events have each id on the way to the partner's.
-- uses: stitched_log
SELECT unnest(['request_duid_sha256', 'most_associated_duid_sha256', 'person_id', 'partner_id']) AS column_name,
       total_rows, unnest(filled) AS filled_rows, total_rows - unnest(filled) AS unfilled_rows,
       unnest(filled) / nullif(total_rows, 0) AS fill_rate
FROM (SELECT count(*) AS total_rows,
             [count(nullif(request_duid_sha256, '')), count(nullif(most_associated_duid_sha256, '')),
              count(person_id), count(partner_id)] AS filled
      FROM stitched_log WHERE 1 IN (has_won, has_click, has_conv))
