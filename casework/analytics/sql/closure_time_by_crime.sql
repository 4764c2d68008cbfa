WITH totals AS (
    SELECT crime_type, count(*) AS total_cases, sum(close_date - open_date) AS days
    FROM ${case_status} JOIN ${case_crimes} USING (case_id)
    WHERE case_status = 'Closed'
    GROUP BY crime_type
)
-- Rounded half away from zero in whole numbers, since avg() would go through a double.
SELECT crime_type, total_cases,
       ((sign(days) * ((20000 * abs(days) + total_cases) // (2 * total_cases)))::BIGINT
        * 0.0001)::DECIMAL(14, 4) AS avg_days_to_close
FROM totals
