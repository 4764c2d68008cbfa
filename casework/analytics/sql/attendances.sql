SELECT DISTINCT personnel_id, case_id, case_event_id FROM staff_link WHERE link_type = 'participate'
