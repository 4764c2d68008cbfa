SELECT case_id, case_status,
       (if(case_status = 'Open', DATE '2025-06-30', close_date) - open_date)::INT AS working_time
FROM ${case_status}
WHERE working_time >= 30
