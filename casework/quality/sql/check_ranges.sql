SELECT 'department' AS table_name, did AS key_id, 'budget' AS column_name, budget AS bad_value
FROM department WHERE budget <= 0
UNION ALL
SELECT 'personnel', personnel_id, 'clearance_lvl', clearance_lvl
FROM personnel WHERE clearance_lvl NOT BETWEEN 1 AND 4
