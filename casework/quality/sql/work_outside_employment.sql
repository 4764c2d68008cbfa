WITH work (personnel_id, work_kind, work_id, day) AS (
    SELECT personnel_id, 'analysis', analysis_id, analysis_date FROM lab_analysis
    UNION
    SELECT personnel_id, 'transfer', custody_id, scanned_at::DATE
    FROM ${signatures} JOIN ${transfers} USING (custody_id)
    UNION
    SELECT personnel_id, 'event', case_event_id, event_date
    FROM ${attendances} JOIN case_event USING (case_event_id)
    UNION
    SELECT personnel_id, 'warrant', warrant_id, issue_date
    FROM ${warrant_work} JOIN warrant USING (warrant_id)
)
SELECT personnel_id, work_kind, count(*) AS outside_count,
       min(day) AS first_date, max(day) AS last_date
FROM work JOIN personnel USING (personnel_id)
WHERE day NOT BETWEEN start_date AND coalesce(end_date, day)
GROUP BY ALL
