WITH versions AS (
    SELECT case_id, case_status, requested_at AS valid_from
    FROM ${case_upserts}
    QUALIFY change_id = max(change_id) OVER (PARTITION BY case_id, requested_at)
    UNION ALL
    SELECT case_id, case_status, NULL FROM ${case_status}
), starts AS (
    SELECT * FROM versions
    WINDOW history AS (PARTITION BY case_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER history = 1
         OR case_status IS DISTINCT FROM lag(case_status) OVER history
)
SELECT case_id, (row_number() OVER history)::INT AS period_no, case_status, valid_from,
       lead(valid_from) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY case_id ORDER BY valid_from NULLS FIRST)
