WITH gone AS (
    SELECT did FROM change_requests WHERE change_type = 'delete_department'
    EXCEPT SELECT key_id FROM ${restrict_delete} WHERE table_name = 'department'
)
SELECT 'department' AS table_name, (SELECT count(*) FROM department) - count(*) AS rows_deleted,
       count(*) AS rows_left, coalesce(sum(did), 0)::DECIMAL(38, 0) AS key_sum
FROM department ANTI JOIN gone USING (did)
