WITH versions AS (
    SELECT * FROM ${case_status}
    UNION ALL BY NAME
    SELECT * FROM ${case_upserts}
    UNION ALL BY NAME
    SELECT case_id, requested_at, change_id, true AS deleted
    FROM change_requests WHERE change_type = 'delete_case'
)
SELECT case_id, open_date, close_date, investigation_tid, case_status
FROM versions
QUALIFY deleted IS NULL AND row_number() OVER (
    PARTITION BY case_id ORDER BY requested_at DESC NULLS LAST, change_id DESC
) = 1
