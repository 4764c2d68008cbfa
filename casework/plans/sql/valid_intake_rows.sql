-- The intake rows with no fault in their batch and target, and their typed-in texts by name.
WITH texts AS (
    SELECT row_id, map_from_entries(list((column_name, text))) AS texts
    FROM ${intake_entries}
    WHERE given
    GROUP BY row_id
)
SELECT *
FROM (SELECT DISTINCT * FROM intake_rows)
ANTI JOIN ${intake_faults} USING (batch_id, table_name)
LEFT JOIN texts USING (row_id)
