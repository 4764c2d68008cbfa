SELECT * FROM ${case_summary} WHERE case_status = 'Open'
