SELECT case_id, open_date, close_date, investigation_tid,
       CASE WHEN open_date IS NOT NULL THEN if(close_date IS NULL, 'Open', 'Closed')
            WHEN close_date IS NULL THEN 'Pending'
       END AS case_status
FROM case_record
