WITH items AS (
    SELECT lower(evidence_type) AS evidence_type, coalesce(chain_status, 'MISSING') AS chain_status,
           evidence_id IN (SELECT evidence_id FROM lab_analysis)
               AND sent_to_lab IS NOT TRUE AS unsent
    FROM evidence_items LEFT JOIN ${custody_chains} USING (evidence_id)
)
SELECT evidence_type, chain_status, count(*) AS item_count,
       count(*) FILTER (unsent) AS analysed_without_transfer
FROM items
GROUP BY ROLLUP (evidence_type, chain_status)
HAVING item_count > 0
