WITH people AS (
    SELECT personnel_id FROM change_requests WHERE change_type = 'delete_person'
    INTERSECT SELECT personnel_id FROM personnel
    EXCEPT SELECT personnel_id FROM lab_analysis
), fates AS (
    SELECT table_name, personnel_id, personnel_id IN (FROM people) AS deleted
    FROM (SELECT DISTINCT * FROM ${relation_rows})
), relations (table_name) AS (
    SELECT unnest(['personnel', 'contact_info', 'detectives', 'forensic_analyst',
                   'administrative_staff', 'handle', 'participate', 'part_of', 'handled_by'])
)
SELECT table_name, count(*) FILTER (deleted) AS rows_deleted,
       count(*) FILTER (NOT deleted) AS rows_left,
       coalesce(sum(personnel_id) FILTER (NOT deleted), 0)::DECIMAL(38, 0) AS key_sum
FROM relations LEFT JOIN fates USING (table_name)
GROUP BY table_name
