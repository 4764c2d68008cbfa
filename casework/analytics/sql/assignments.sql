SELECT DISTINCT personnel_id, case_id FROM staff_link WHERE link_type = 'handle'
