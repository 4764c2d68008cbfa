SELECT table_name, row_key, count(*) AS copies FROM ${relation_rows} GROUP BY ALL HAVING copies > 1
