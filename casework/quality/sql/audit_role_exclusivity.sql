SELECT personnel_id, count(*)::INT AS role_count
FROM ${roles_held}
GROUP BY personnel_id
HAVING role_count > 1
