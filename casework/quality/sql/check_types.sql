SELECT table_name, column_name, text AS bad_value, count(*) AS row_count
FROM ${intake_entries}
WHERE rule = 'type'
GROUP BY ALL
