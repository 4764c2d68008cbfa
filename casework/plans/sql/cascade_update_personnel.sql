WITH kept AS (
    SELECT personnel_id, last(new_personnel_id ORDER BY requested_at, change_id) AS new_id
    FROM change_requests SEMI JOIN personnel USING (personnel_id)
    WHERE change_type = 'renumber_person' AND new_personnel_id IS NOT NULL
    GROUP BY personnel_id
), applied AS (
    SELECT * FROM kept
    WHERE new_id NOT IN (SELECT personnel_id FROM personnel)
    QUALIFY count(*) OVER (PARTITION BY new_id) = 1
), relations (table_name) AS (
    SELECT unnest(['personnel', 'lab_analysis', 'contact_info', 'detectives', 'forensic_analyst',
                   'administrative_staff', 'handle', 'participate', 'part_of', 'handled_by'])
)
SELECT table_name, count(row_key) AS row_count, count(new_id) AS rows_changed,
       coalesce(sum(coalesce(new_id, personnel_id)), 0)::DECIMAL(38, 0) AS key_sum
FROM relations
LEFT JOIN (SELECT DISTINCT * FROM ${relation_rows}) USING (table_name)
LEFT JOIN applied USING (personnel_id)
GROUP BY table_name
