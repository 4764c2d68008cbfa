WITH RECURSIVE links AS (
    SELECT * FROM ${assignments} SEMI JOIN personnel USING (personnel_id)
), reached (personnel_id, hops, source_id) USING KEY (personnel_id) AS (
    SELECT personnel_id, 0, personnel_id FROM ${audit_role_exclusivity}
    UNION ALL
    SELECT colleague.personnel_id, min(hops) + 1, min(source_id)
    FROM reached JOIN links USING (personnel_id) JOIN links AS colleague USING (case_id)
    WHERE colleague.personnel_id NOT IN (SELECT personnel_id FROM recurring.reached)
    GROUP BY colleague.personnel_id
)
SELECT personnel_id, hops, source_id FROM personnel LEFT JOIN reached USING (personnel_id)
