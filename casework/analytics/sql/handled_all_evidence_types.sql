WITH handled AS (
    SELECT personnel_id, list(DISTINCT lower(evidence_type)) AS types
    FROM ${signatures} JOIN ${transfers} USING (custody_id) JOIN evidence_items USING (evidence_id)
    GROUP BY personnel_id
)
SELECT personnel_id, p_name, p_role
FROM personnel LEFT JOIN handled USING (personnel_id)
WHERE list_has_all(
    coalesce(types, []),
    (SELECT coalesce(list(DISTINCT lower(evidence_type)), []) FROM evidence_items)
)
