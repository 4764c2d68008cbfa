-- The batches of the enclosing statement's "claims" that are refused when taken one by one.
WITH RECURSIVE hopeless AS (
    SELECT batch_id FROM claims GROUP BY batch_id, key HAVING count(*) > 1 OR bool_or(is_stored)
), queue AS MATERIALIZED (
    SELECT batch_id, list(key) AS keys, row_number() OVER (ORDER BY batch_id) AS place
    FROM (FROM claims ANTI JOIN hopeless USING (batch_id)
          QUALIFY count(*) OVER (PARTITION BY key) > 1)
    GROUP BY batch_id
), walk (place, batch_id, refused, taken) AS (
    SELECT 0::BIGINT, NULL::BIGINT, false, []::VARCHAR[]
    UNION ALL
    SELECT queue.place, queue.batch_id, list_has_any(taken, keys),
           if(list_has_any(taken, keys), taken, taken || keys)
    FROM walk JOIN queue ON queue.place = walk.place + 1
)
SELECT batch_id FROM hopeless UNION SELECT batch_id FROM walk WHERE refused
