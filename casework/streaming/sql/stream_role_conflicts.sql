WITH requests AS (
    SELECT DISTINCT row_id, personnel_id, table_name AS role, sent_at
    FROM intake_rows SEMI JOIN personnel USING (personnel_id)
    WHERE table_name IN ('detectives', 'forensic_analyst', 'administrative_staff')
), roles AS (
    SELECT personnel_id, role, sent_at FROM requests
    UNION ALL
    SELECT personnel_id, role, TIMESTAMP '-infinity' FROM ${roles_held}
), moments AS (
    SELECT *, (SELECT count(DISTINCT role) FROM roles
               WHERE personnel_id = requests.personnel_id AND sent_at <= requests.sent_at) AS held
    FROM requests
)
SELECT personnel_id, max(held)::INT AS role_count, count(*) AS request_count,
       min(sent_at) FILTER (held > 1) AS conflict_at
FROM moments
GROUP BY personnel_id
HAVING role_count > 1
