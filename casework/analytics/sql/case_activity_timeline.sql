WITH activities (case_id, activity_type, kind, activity_date) AS (
    SELECT case_id, 'Warrant Issued', warrant_type, issue_date FROM warrant
    UNION ALL
    SELECT case_id, 'Case Event', event_type, event_date FROM case_event
    UNION ALL
    SELECT case_id, 'Evidence Collected', evidence_type, collection_date FROM evidence_items
)
SELECT DISTINCT case_id, activity_type, lower(kind) AS description, activity_date FROM activities
