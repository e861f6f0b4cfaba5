-- All invalid stages and log codes.
WITH coded AS (
    SELECT unnest(['dma', 'conv_tracker_id', 'deal_id']) AS column_name, unnest(['market', 'tracker', 'deal']) AS kind,
           unnest([dma, conv_tracker_id, deal_id]) AS code
    FROM ad_log
), invalid AS (
    SELECT 'ad_log' AS table_name, column_name, code AS invalid_value
    FROM coded ANTI JOIN ad_entities USING (kind, code) WHERE code IS DISTINCT FROM ''
    UNION ALL
    SELECT 'opportunities', 'stage_name', stage_name FROM opportunities
    WHERE coalesce(stage_name, '')
        NOT IN ('Prospecting', 'Discovery', 'Evaluation', 'Negotiation', 'Closed Won', 'Closed Lost')
), counted AS (SELECT *, count(*) AS row_count FROM invalid GROUP BY ALL)
SELECT *, (sum(row_count) OVER whole)::BIGINT AS failed_rows, count(invalid_value) OVER whole AS invalid_value_count
FROM counted WINDOW whole AS (PARTITION BY table_name, column_name) QUALIFY invalid_value IS NOT NULL
