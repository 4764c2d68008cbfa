SELECT row_id, batch_id,
       (SELECT coalesce(max(case_id), 0) FROM case_record)
           + row_number() OVER (ORDER BY batch_id, row_id) AS case_id,
       try_cast(texts['open_date'] AS DATE) AS open_date,
       try_cast(texts['close_date'] AS DATE) AS close_date,
       try_cast(texts['investigation_tid'] AS BIGINT) AS investigation_tid,
       CASE WHEN open_date IS NOT NULL THEN if(close_date IS NULL, 'Open', 'Closed')
            WHEN close_date IS NULL THEN 'Pending'
       END AS case_status
FROM ${valid_intake_rows}
WHERE table_name = 'case_record'
