WITH findings (check_name, table_name) AS (
    SELECT 'check_primary_key', table_name FROM ${check_primary_key}
    UNION ALL SELECT 'check_unique', table_name FROM ${check_unique}
    UNION ALL SELECT 'check_allowed_values', table_name FROM ${check_allowed_values}
    UNION ALL SELECT 'check_ranges', table_name FROM ${check_ranges}
    UNION ALL SELECT 'check_lengths', table_name FROM ${check_lengths}
    UNION ALL SELECT 'check_foreign_keys', table_name FROM ${check_foreign_keys}
    UNION ALL SELECT 'audit_role_exclusivity', 'personnel' FROM ${audit_role_exclusivity}
)
SELECT *, count(*) AS violations FROM findings GROUP BY ALL
