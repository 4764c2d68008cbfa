WITH RECURSIVE ties AS (
    SELECT booking.case_id AS a, item.case_id AS b
    FROM (SELECT case_id, evidence_id FROM lab_analysis
          UNION SELECT case_id, evidence_id FROM chain_of_custody) AS booking
    JOIN evidence_items AS item USING (evidence_id)
    WHERE a <> b
      AND a IN (SELECT case_id FROM case_record)
      AND b IN (SELECT case_id FROM case_record)
), edges AS (
    SELECT a, b FROM ties UNION SELECT b, a FROM ties
), reached (case_id, origin) AS (
    SELECT a, a FROM edges
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = case_id WHERE origin < b
)
SELECT case_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY case_id
