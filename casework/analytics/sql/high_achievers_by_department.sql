WITH achievers AS (
    SELECT did, personnel_id
    FROM ${assignments} JOIN ${case_status} USING (case_id) JOIN personnel USING (personnel_id)
    WHERE case_status = 'Closed'
    GROUP BY did, personnel_id, year(close_date)
    QUALIFY count(*) >= avg(count(*)) OVER (PARTITION BY did, year(close_date))
)
SELECT did, dname, count(DISTINCT personnel_id) AS nb_of_high_achieving_personnel
FROM achievers JOIN department USING (did)
GROUP BY ALL
