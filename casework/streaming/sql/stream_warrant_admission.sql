SELECT sent_at::DATE AS sent_date, count(*) - count(reject_reason) AS admitted,
       count(reject_reason) AS refused
FROM ${guard_warrant_case_open}
JOIN (SELECT DISTINCT row_id, sent_at FROM intake_rows) USING (row_id)
GROUP BY ALL
