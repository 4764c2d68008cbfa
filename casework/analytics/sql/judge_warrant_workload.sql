WITH work AS (
    SELECT * FROM ${warrant_work} JOIN warrant USING (warrant_id)
), judges AS (
    SELECT judge_id, jname, lower(jrole) AS jrole,
           count(DISTINCT warrant_id) AS warrant_count,
           count(DISTINCT case_id) AS case_count,
           count(DISTINCT personnel_id) AS personnel_count
    FROM judge LEFT JOIN work USING (judge_id)
    GROUP BY ALL
)
SELECT *, (SELECT 1 + count(*) FROM judges
           WHERE jrole = j.jrole AND warrant_count > j.warrant_count)::INT AS role_rank
FROM judges AS j
