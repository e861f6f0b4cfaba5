-- Each user's impressions per line item and window of the flight.
-- uses: user_impressions
WITH windows(window_label, first, last) AS (
    VALUES ('Weekly (7/30-8/5)', '2025-07-30', '2025-08-05'), ('Weekly (8/6-8/12)', '2025-08-06', '2025-08-12'),
           ('Weekly (8/13-8/19)', '2025-08-13', '2025-08-19'), ('Weekly (8/20-8/26)', '2025-08-20', '2025-08-26'),
           ('Weekly (8/27-9/2)', '2025-08-27', '2025-09-02'), ('Weekly (9/3-9/5)', '2025-09-03', '2025-09-05'),
           ('Total (7/30-8/19)', '2025-07-30', '2025-08-19'), ('Total (7/30-9/05)', '2025-07-30', '2025-09-05')
)
SELECT advertiser_id, line_item_id, window_label, uniq_imp_id, sum(has_won)::BIGINT AS imps
FROM user_impressions JOIN windows ON local_date BETWEEN first::DATE AND last::DATE GROUP BY ALL
