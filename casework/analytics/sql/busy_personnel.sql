SELECT * FROM ${personnel_activity} WHERE cases_assigned >= 2
