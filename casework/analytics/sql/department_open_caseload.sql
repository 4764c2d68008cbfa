WITH caseloads AS (
    SELECT DISTINCT did, case_id, open_date, close_date
    FROM ${assignments}
    JOIN case_record USING (case_id)
    JOIN personnel USING (personnel_id)
    JOIN department USING (did)
), by_month AS (
    SELECT *, last_day(unnest(
        generate_series(DATE '2022-01-01', DATE '2025-06-01', INTERVAL 1 MONTH)
    )) AS month_end
    FROM caseloads
)
SELECT did, month_end, count(*) AS open_cases,
       count(*) FILTER (month_end - open_date >= 30) AS aged_cases
FROM by_month
WHERE open_date <= month_end AND (close_date IS NULL OR close_date > month_end)
GROUP BY ALL
