SELECT case_id, case_status, count(*) AS total_warrants
FROM warrant JOIN ${case_status} USING (case_id)
GROUP BY case_id, case_status
HAVING total_warrants > (SELECT count(*) / count(DISTINCT case_id) FROM warrant)
