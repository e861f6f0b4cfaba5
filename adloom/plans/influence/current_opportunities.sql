-- The newest version of each opportunity.
WITH parsed AS (
    SELECT opportunity_id, account_id, stage_name,
           if(try_cast(created_at AS DATE)::VARCHAR = created_at AND len(created_at) = 10,
              try_cast(created_at AS DATE), NULL) AS created_at,
           if(try_cast(close_date AS DATE)::VARCHAR = close_date AND len(close_date) = 10,
              try_cast(close_date AS DATE), NULL) AS close_date,
           if(isnan(amount), NULL, amount) AS amount, updated_at
    FROM opportunities WHERE opportunity_id IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY opportunity_id) AS versions FROM parsed
QUALIFY row_number() OVER (
    PARTITION BY opportunity_id
    ORDER BY updated_at DESC NULLS LAST, amount DESC NULLS LAST, close_date DESC NULLS LAST,
             created_at DESC NULLS LAST, account_id DESC NULLS LAST, stage_name DESC NULLS LAST) = 1
