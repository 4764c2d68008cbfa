SELECT DISTINCT warrant_id, personnel_id, judge_id FROM staff_link WHERE link_type = 'handled_by'
