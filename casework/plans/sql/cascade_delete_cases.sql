WITH cases AS (
    SELECT case_id FROM change_requests SEMI JOIN case_record USING (case_id)
    WHERE change_type = 'delete_case'
), fates AS (
    SELECT table_name, if(table_name = 'handled_by', warrant_id, case_id) AS key,
           (case_id IN (FROM cases)
            OR evidence_id IN (SELECT evidence_id FROM evidence_items WHERE case_id IN (FROM cases))
            OR case_event_id IN (SELECT case_event_id FROM case_event WHERE case_id IN (FROM cases))
            OR warrant_id IN (SELECT warrant_id FROM warrant WHERE case_id IN (FROM cases))
           ) IS TRUE AS deleted
    FROM (SELECT DISTINCT * FROM ${relation_rows})
), relations (table_name) AS (
    SELECT unnest(['case_record', 'crime_type', 'warrant', 'case_event', 'evidence_items',
                   'lab_analysis', 'has', 'handle', 'participate', 'handled_by'])
)
SELECT table_name, count(*) FILTER (deleted) AS rows_deleted,
       count(*) FILTER (NOT deleted) AS rows_left,
       coalesce(sum(key) FILTER (NOT deleted), 0)::DECIMAL(38, 0) AS key_sum
FROM relations LEFT JOIN fates USING (table_name)
GROUP BY table_name
