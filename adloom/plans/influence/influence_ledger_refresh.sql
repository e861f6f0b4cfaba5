-- The ledger against its state with only the touches before August, which are the start of each path.
-- uses: touchpoint_credit_ledger
WITH ledger AS (
    SELECT *, count(*) FILTER (touch_date < DATE '2025-08-01') OVER deal AS early,
           sum(first_touch_influence) OVER deal AS amount
    FROM touchpoint_credit_ledger WINDOW deal AS (PARTITION BY opportunity_id)
)
SELECT touchpoint_id, opportunity_id, touch_sequence, touch_count, weighted_influence,
       amount * CASE WHEN touch_sequence > early THEN NULL WHEN early <= 2 THEN 1 / early
                     WHEN touch_sequence IN (1, early) THEN 0.4 ELSE 0.2 / (early - 2) END
                         AS previous_weighted_influence,
       CASE WHEN touch_sequence > early THEN 'inserted' WHEN touch_count > early THEN 'updated' ELSE 'unchanged' END
           AS change_type
FROM ledger
