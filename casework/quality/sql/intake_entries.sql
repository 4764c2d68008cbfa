-- One row per intake row and typed-in column of its target, with the first rule that it breaks.
WITH rules (table_name, column_name, kind, required, longest) AS (
    VALUES ('case_record', 'open_date', 'date', false, NULL),
           ('case_record', 'close_date', 'date', false, NULL),
           ('case_record', 'investigation_tid', 'bigint', true, NULL),
           ('department', 'dname', 'text', true, 30),
           ('department', 'budget', 'int', false, NULL),
           ('judge', 'jname', 'text', true, 15),
           ('judge', 'jrole', 'listed', true, 15),
           ('personnel', 'p_name', 'text', true, 20),
           ('personnel', 'p_role', 'text', false, 20),
           ('personnel', 'start_date', 'date', true, NULL),
           ('personnel', 'end_date', 'date', false, NULL),
           ('personnel', 'clearance_lvl', 'int', false, NULL),
           ('warrant', 'warrant_type', 'listed', true, 15),
           ('warrant', 'issue_date', 'date', true, NULL),
           ('warrant', 'exp_date', 'date', true, NULL),
           ('case_event', 'event_type', 'listed', true, 25),
           ('case_event', 'event_date', 'date', true, NULL),
           ('case_event', 'notes', 'text', false, 100),
           ('evidence_items', 'storage_loct', 'text', false, 50),
           ('evidence_items', 'evidence_type', 'listed', true, 20),
           ('evidence_items', 'collection_date', 'date', true, NULL),
           ('crime_type', 'crime_type', 'text', true, 20),
           ('lab_analysis', 'findings', 'text', false, 100),
           ('lab_analysis', 'technique_used', 'listed', false, 30),
           ('lab_analysis', 'analysis_date', 'date', true, NULL),
           ('chain_of_custody', 'custody_timestamp', 'time', true, NULL),
           ('chain_of_custody', 'transfer_reason', 'listed', true, 35)
), cells AS (
    SELECT *, list_filter(row_fields, lambda entry: entry.name = column_name) AS entries,
           len(entries) > 0 AS given, entries[1].value AS text
    FROM (SELECT DISTINCT * FROM intake_rows) JOIN rules USING (table_name)
)
SELECT row_id, batch_id, table_name, cells.column_name, given, text,
       CASE WHEN text IS NULL THEN if(required, 'not_null', NULL)
            WHEN NOT CASE kind
                WHEN 'date' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '1000'
                                 AND try_cast(text AS DATE) IS NOT NULL
                WHEN 'time' THEN regexp_full_match(text, '\d\d:[0-5]\d:[0-5]\d') AND text < '24'
                WHEN 'int' THEN regexp_full_match(text, '-?\d+')
                                AND try_cast(text AS INT) IS NOT NULL
                WHEN 'bigint' THEN regexp_full_match(text, '-?\d+')
                                   AND try_cast(text AS BIGINT) IS NOT NULL
                ELSE true END THEN 'type'
            WHEN length(text) > longest THEN 'length'
            WHEN kind = 'listed' AND allowed.value IS NULL THEN 'allowed'
            WHEN cells.column_name = 'budget' AND try_cast(text AS INT) <= 0 THEN 'range'
            WHEN cells.column_name = 'clearance_lvl' AND try_cast(text AS INT) NOT BETWEEN 1 AND 4
                THEN 'range'
       END AS rule
FROM cells
LEFT JOIN ${allowed_values} AS allowed
    ON allowed.column_name = cells.column_name AND allowed.value = lower(text)
