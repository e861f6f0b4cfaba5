-- Opportunities per stage that have a valid touch, only faulty ones, or none.
-- uses: current_opportunities matched_touches
SELECT stage_name, count(*) AS opportunities, coalesce(sum(amount), 0) AS total_amount,
       count(*) FILTER (valid) AS influenced_count, coalesce(sum(amount) FILTER (valid), 0) AS influenced_amount,
       count(*) FILTER (NOT valid) AS rejected_count, coalesce(sum(amount) FILTER (NOT valid), 0) AS rejected_amount,
       count(*) FILTER (valid IS NULL) AS untouched_count,
       coalesce(sum(amount) FILTER (valid IS NULL), 0) AS untouched_amount
FROM current_opportunities
LEFT JOIN (SELECT opportunity_id, bool_or(is_valid) AS valid FROM matched_touches GROUP BY ALL) USING (opportunity_id)
GROUP BY ALL
