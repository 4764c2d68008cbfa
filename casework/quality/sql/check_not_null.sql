SELECT table_name, column_name, count(*) FILTER (given IS NOT TRUE) AS absent_rows,
       count(*) FILTER (given) AS null_rows, min(row_id) AS first_row_id
FROM ${intake_faults}
WHERE rule = 'not_null'
GROUP BY ALL
