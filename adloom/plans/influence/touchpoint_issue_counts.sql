-- Faulty touches per issue.
-- uses: touchpoint_audit
SELECT issue_type, count(*) AS touchpoints FROM touchpoint_audit GROUP BY ALL
