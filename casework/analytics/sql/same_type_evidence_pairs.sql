WITH partners AS (
    SELECT case_id, lower(evidence_type) AS kind,
           count(*) OVER (PARTITION BY case_id, lower(evidence_type)) - 1 AS others
    FROM evidence_items
)
SELECT case_id, kind AS evidence_type, sum(others)::BIGINT AS same_type_count
FROM partners
WHERE others > 0
GROUP BY ALL
