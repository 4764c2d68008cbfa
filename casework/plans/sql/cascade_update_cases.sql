WITH kept AS (
    SELECT case_id, last(new_case_id ORDER BY requested_at, change_id) AS new_id
    FROM change_requests SEMI JOIN case_record USING (case_id)
    WHERE change_type = 'renumber_case' AND new_case_id IS NOT NULL
    GROUP BY case_id
), applied AS (
    SELECT * FROM kept
    WHERE new_id NOT IN (SELECT case_id FROM case_record)
    QUALIFY count(*) OVER (PARTITION BY new_id) = 1
)
SELECT table_name, case_id AS old_case_id, new_id AS new_case_id,
       count(DISTINCT row_key) AS rows_changed
FROM ${relation_rows} JOIN applied USING (case_id)
GROUP BY ALL
