SELECT row_id, batch_id,
       (SELECT coalesce(max(personnel_id), 0) FROM personnel)
           + row_number() OVER (ORDER BY batch_id, row_id) AS personnel_id,
       texts['p_name'] AS p_name,
       texts['p_role'] AS p_role,
       try_cast(texts['start_date'] AS DATE) AS start_date,
       try_cast(texts['end_date'] AS DATE) AS end_date,
       if(map_contains(texts, 'clearance_lvl'), try_cast(texts['clearance_lvl'] AS INT), 4)
           AS clearance_lvl,
       did
FROM ${valid_intake_rows}
WHERE table_name = 'personnel'
