WITH counts (report, row_count) AS (
    SELECT 'cases_fully_analyzed', count(*) FROM ${cases_fully_analyzed}
    UNION ALL SELECT 'evidence_after_warrant', count(*) FROM ${evidence_after_warrant}
    UNION ALL SELECT 'bio_evidence_cases', count(*) FROM ${bio_evidence_cases}
    UNION ALL SELECT 'cases_without_evidence', count(*) FROM ${cases_without_evidence}
    UNION ALL SELECT 'high_achievers_by_department', count(*) FROM ${high_achievers_by_department}
    UNION ALL SELECT 'handled_all_evidence_types', count(*) FROM ${handled_all_evidence_types}
    UNION ALL SELECT 'above_average_warrant_cases', count(*) FROM ${above_average_warrant_cases}
    UNION ALL SELECT 'closed_case_resources', count(*) FROM ${closed_case_resources}
    UNION ALL SELECT 'budget_raise', count(*) FROM ${budget_raise}
    UNION ALL SELECT 'evidence_custody_outer', count(*) FROM ${evidence_custody_outer}
    UNION ALL SELECT 'custody_chain_status', count(*) FROM ${custody_chain_status}
)
SELECT * FROM counts
