WITH RECURSIVE cases AS (
    SELECT case_id FROM case_record WHERE open_date IS NOT NULL AND close_date < DATE '2024-01-01'
), fates AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_number,
           (case_id IN (FROM cases)
            OR evidence_id IN (SELECT evidence_id FROM evidence_items WHERE case_id IN (FROM cases))
            OR case_event_id IN (SELECT case_event_id FROM case_event WHERE case_id IN (FROM cases))
            OR warrant_id IN (SELECT warrant_id FROM warrant WHERE case_id IN (FROM cases))
           ) IS TRUE AS moved
    FROM (SELECT DISTINCT * FROM ${relation_rows})
), ids AS MATERIALIZED (
    SELECT row_number, table_name,
           unnest(['department', 'department', 'judge', 'personnel', 'case_record', 'warrant',
                   'case_event', 'evidence_items', 'chain_of_custody', 'lab_analysis']) AS owner,
           unnest([did, oversee_did, judge_id, personnel_id, case_id, warrant_id, case_event_id,
                   evidence_id, custody_id, if(table_name = 'lab_analysis', row_key, NULL)::BIGINT])
               AS id
    FROM fates
), archived AS (
    SELECT row_number FROM fates
    WHERE moved
       OR table_name = 'part_of' AND custody_id IN (SELECT custody_id FROM fates WHERE moved)
    UNION
    SELECT parent.row_number
    FROM archived JOIN ids AS child USING (row_number) JOIN ids AS parent USING (owner, id)
    WHERE parent.table_name = owner
), relations AS (
    SELECT table_name FROM ${build_case_database}
), sums AS (
    SELECT table_name, sum(id) AS id_sum FROM ids SEMI JOIN archived USING (row_number) GROUP BY ALL
)
SELECT table_name, count(*) FILTER (moved) AS rows_moved,
       count(*) FILTER (NOT moved AND row_number IN (FROM archived)) AS rows_copied,
       count(*) FILTER (NOT moved) AS rows_live,
       coalesce(any_value(id_sum), 0)::DECIMAL(38, 0) AS id_sum
FROM relations LEFT JOIN fates USING (table_name) LEFT JOIN sums USING (table_name)
GROUP BY table_name
