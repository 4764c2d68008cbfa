SELECT count(DISTINCT personnel_id) AS number_of_personnel,
       count(DISTINCT judge_id) AS number_of_judges
FROM ${warrant_work}
