WITH months AS (
    SELECT last_day(open_date) AS month_end FROM case_record
    UNION SELECT last_day(close_date) FROM case_record WHERE open_date IS NOT NULL
    UNION SELECT last_day(collection_date) FROM evidence_items
    UNION SELECT last_day(analysis_date) FROM lab_analysis
    UNION SELECT last_day(issue_date) FROM warrant
)
SELECT date_trunc('month', month_end)::DATE AS month_start,
       (SELECT count(*) FROM case_record WHERE last_day(open_date) = month_end) AS cases_opened,
       (SELECT count(open_date) FROM case_record
        WHERE last_day(close_date) = month_end) AS cases_closed,
       (SELECT count(*) FROM evidence_items
        WHERE last_day(collection_date) = month_end) AS evidence_collected,
       (SELECT count(*) FROM lab_analysis
        WHERE last_day(analysis_date) = month_end) AS evidence_analyzed,
       (SELECT count(*) - count(end_date) FROM personnel) AS active_personnel,
       (SELECT count(*) FROM warrant WHERE last_day(issue_date) = month_end) AS warrants_issued,
       (SELECT round(avg(close_date - open_date))::INT FROM case_record
        WHERE last_day(close_date) = month_end) AS avg_case_duration
FROM months
WHERE month_end IS NOT NULL
