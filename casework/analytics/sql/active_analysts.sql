SELECT personnel_id, p_name FROM personnel WHERE analyst_id IS NOT NULL AND end_date IS NULL
