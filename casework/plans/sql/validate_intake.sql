SELECT row_id, batch_id, table_name, column_name, rule FROM ${intake_faults}
