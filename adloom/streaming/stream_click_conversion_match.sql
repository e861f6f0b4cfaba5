-- Every conversion with each click of its user in the 60 days before.
-- uses: clean_marketing_events
SELECT DISTINCT c.event_id AS conversion_id, k.event_id AS click_id, anonymous_user_id, c.event_at AS conversion_at,
       k.event_at AS click_at, date_sub('second', k.event_at, c.event_at) AS seconds_to_convert
FROM clean_marketing_events c JOIN clean_marketing_events k USING (anonymous_user_id)
WHERE c.has_conversion AND k.has_click AND k.event_at BETWEEN c.event_at - INTERVAL 60 DAYS AND c.event_at
