SELECT DISTINCT personnel_id, custody_id FROM staff_link WHERE link_type = 'part_of'
