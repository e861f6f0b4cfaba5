-- Audience codes of the name tables and of the log.
WITH custom AS (
    SELECT code, min(coalesce(display_name, name)) AS name, min(entity_id) AS custom_segment_id
    FROM ad_entities WHERE kind = 'custom_segment' GROUP BY code
), retargeting AS (
    SELECT code, min(name) AS name FROM ad_entities WHERE kind = 'rt_segment' GROUP BY code
), logged AS (
    SELECT matched_cseg_and_rt AS code, count(*) AS rows FROM ad_log GROUP BY code
)
SELECT code AS matched_cseg_and_rt, if(custom_segment_id IS NULL, retargeting.name, custom.name) AS audience,
       custom_segment_id, coalesce(rows, 0) AS log_rows
FROM custom FULL JOIN retargeting USING (code) FULL JOIN logged USING (code) WHERE code <> ''
