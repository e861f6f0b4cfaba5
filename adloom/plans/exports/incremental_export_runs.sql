-- What five runs deliver. An account has had a delivery once an earlier full run covered one of its rows.
-- uses: named_log
WITH runs(run_number, end_date) AS (
    VALUES (1, DATE '2025-09-05'), (2, DATE '2025-09-05'), (3, DATE '2025-09-06'), (4, DATE '2025-09-07'),
           (5, DATE '2025-09-07')
), dated AS (
    SELECT advertiser_id, cost, local_time::DATE AS day, min(day) OVER (PARTITION BY advertiser_id) AS first_day
    FROM named_log
), modes AS (
    SELECT *, CASE WHEN run_number = 1 THEN 'sample' WHEN run_number IN (3, 4) AND first_day < end_date THEN 'daily'
                   ELSE 'backfill' END AS run_mode
    FROM dated JOIN runs ON day <= end_date
)
SELECT advertiser_id, run_number, run_mode, end_date, if(run_number = 1, least(count(*), 20), count(*)) AS row_count,
       if(run_number = 1, NULL, coalesce(sum(cost), 0) / 1e6) AS cost
FROM modes WHERE run_mode <> 'daily' OR day = end_date
GROUP BY advertiser_id, run_number, run_mode, end_date
