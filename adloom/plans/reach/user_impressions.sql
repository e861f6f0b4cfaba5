-- Won bids with a line item and a user, dated in US Eastern time.
SELECT *, timezone('US/Eastern', timezone('UTC', request_time))::DATE AS local_date,
       local_date - ((isodow(local_date) + 4) % 7)::INT AS week_start
FROM ad_log WHERE has_won > 0 AND line_item_id IS NOT NULL AND uniq_imp_id IS NOT NULL
