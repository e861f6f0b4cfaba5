-- Each person's seeded pick among their partner ids.
SELECT person_id, arg_min(partner_id, md5('42|' || person_id || '|' || partner_id)) AS partner_id,
       count(DISTINCT partner_id) AS candidates
FROM partner_crosswalk WHERE person_id <> '' AND partner_id <> '' GROUP BY person_id
