-- The masked log in an agency's own columns and names.
-- uses: privacy_safe_log
SELECT auction_id, line_item_id AS campaign_id, l.campaign_id AS ad_group_id, user_agent AS browser,
       coalesce(cost, 0) / 1e6 AS total_cost,
       if(regexp_full_match(total_time_on_site, '-?[0-9]+(\.[0-9]+)?'), try_cast(total_time_on_site AS DOUBLE), 0)
           AS total_time_on_site,
       if(user_agent IS NULL, 'hidden', 'shared') AS agent_status
FROM privacy_safe_log l
