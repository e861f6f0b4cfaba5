-- Pairs of a reported and a billed amount that differ by more than 1.
SELECT o.opportunity_id, account_id, stage_name, coalesce(if(isnan(amount), NULL, amount), 0) AS amount_reporting,
       coalesce(if(isnan(r.amount_source), NULL, r.amount_source), 0) AS amount_source,
       amount_reporting - coalesce(if(isnan(r.amount_source), NULL, r.amount_source), 0) AS revenue_difference
FROM opportunities o LEFT JOIN revenue_source r ON o.opportunity_id = r.opportunity_id
WHERE abs(revenue_difference) > 1
