SELECT case_id, case_status,
       (SELECT string_agg(crime_type, '; ' ORDER BY crime_type)
        FROM ${case_crimes} WHERE case_id = c.case_id) AS crimes,
       (SELECT count(*) FROM warrant WHERE case_id = c.case_id) AS warrant_count,
       (SELECT count(*) FROM case_event WHERE case_id = c.case_id) AS event_count,
       (SELECT count(*) FROM evidence_items WHERE case_id = c.case_id) AS item_count,
       (SELECT count(*) FROM lab_analysis WHERE case_id = c.case_id) AS analysis_count,
       (SELECT count(*) FROM ${transfers} WHERE case_id = c.case_id) AS transfer_count,
       (SELECT count(*) FROM ${assignments} WHERE case_id = c.case_id) AS handler_count,
       greatest(
           (SELECT max(issue_date) FROM warrant WHERE case_id = c.case_id),
           (SELECT max(event_date) FROM case_event WHERE case_id = c.case_id),
           (SELECT max(collection_date) FROM evidence_items WHERE case_id = c.case_id),
           (SELECT max(analysis_date) FROM lab_analysis WHERE case_id = c.case_id),
           (SELECT max(scanned_at::DATE) FROM chain_of_custody WHERE case_id = c.case_id)
       ) AS last_activity
FROM ${case_status} AS c
