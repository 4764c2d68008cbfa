WITH figures AS (
    SELECT [coalesce(max(cases_opened), 0),
            coalesce(max(cases_closed), 0),
            coalesce(max(evidence_collected), 0),
            coalesce(max(evidence_analyzed), 0),
            (SELECT count(*) - count(end_date) FROM personnel),
            coalesce(max(warrants_issued), 0),
            max(avg_case_duration)] AS numbers
    FROM ${figures_by_month}
    WHERE month_start = DATE '2024-08-01'
)
SELECT unnest(['Cases Opened', 'Cases Closed', 'Evidence Collected', 'Evidence Analyzed',
               'Active Personnel', 'Warrants Issued', 'Average Case Duration']) AS metric,
       unnest(numbers)::VARCHAR AS v
FROM figures
