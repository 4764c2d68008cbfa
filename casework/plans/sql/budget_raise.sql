WITH targeted AS (
    SELECT did
    FROM ${attendances} JOIN ${case_status} USING (case_id) JOIN personnel USING (personnel_id)
    WHERE case_status = 'Open' AND open_date >= DATE '2025-01-01'
), bands (lowest, highest, gain) AS (
    VALUES (-2147483648, 299999, 150000), (300001, 399999, 100000)
)
SELECT did, dname, budget::BIGINT + if(did IN (FROM targeted), coalesce(gain, 50000), 0) AS budget
FROM department LEFT JOIN bands ON budget BETWEEN lowest AND highest
