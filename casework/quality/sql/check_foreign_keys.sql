WITH ids AS (
    UNPIVOT (SELECT DISTINCT * FROM ${relation_rows})
    ON COLUMNS(* EXCLUDE (table_name, row_key)) INTO NAME column_name VALUE id
), parents (column_name, parent_table) AS (
    VALUES ('did', 'department'), ('oversee_did', 'department'), ('judge_id', 'judge'),
           ('personnel_id', 'personnel'), ('case_id', 'case_record'), ('warrant_id', 'warrant'),
           ('case_event_id', 'case_event'), ('evidence_id', 'evidence_items'),
           ('custody_id', 'chain_of_custody')
), stored_ids AS (
    SELECT parent_table, id FROM ids JOIN parents USING (column_name)
    WHERE table_name = parent_table
)
SELECT table_name, column_name, parent_table, id AS missing_id, count(*) AS orphan_rows
FROM ids JOIN parents USING (column_name) ANTI JOIN stored_ids USING (parent_table, id)
GROUP BY ALL
