WITH counts (report, row_count) AS (
    SELECT 'open_cases_by_crime', count(*) FROM ${open_cases_by_crime}
    UNION ALL SELECT 'open_case_handlers', count(*) FROM ${open_case_handlers}
    UNION ALL SELECT 'active_analysts', count(*) FROM ${active_analysts}
    UNION ALL SELECT 'multi_case_handlers', count(*) FROM ${multi_case_handlers}
    UNION ALL SELECT 'same_type_evidence_pairs', count(*) FROM ${same_type_evidence_pairs}
    UNION ALL SELECT 'custody_handlers', count(*) FROM ${custody_handlers}
    UNION ALL SELECT 'search_arrest_warrants', count(*) FROM ${search_arrest_warrants}
    UNION ALL SELECT 'custody_log', count(*) FROM ${custody_log}
    UNION ALL SELECT 'case_activity_timeline', count(*) FROM ${case_activity_timeline}
    UNION ALL SELECT 'long_cases_with_transfers', count(*) FROM ${long_cases_with_transfers}
    UNION ALL SELECT 'former_staff_without_events', count(*) FROM ${former_staff_without_events}
    UNION ALL SELECT 'warrant_participants', count(*) FROM ${warrant_participants}
    UNION ALL SELECT 'closure_time_by_crime', count(*) FROM ${closure_time_by_crime}
    UNION ALL SELECT 'frequent_open_crimes', count(*) FROM ${frequent_open_crimes}
    UNION ALL SELECT 'long_running_cases', count(*) FROM ${long_running_cases}
)
SELECT * FROM counts
