WITH items AS (
    SELECT lower(evidence_type) AS evidence_type, collection_date,
           (SELECT min(greatest(analysis_date, collection_date))
            FROM lab_analysis WHERE evidence_id = item.evidence_id) AS done
    FROM evidence_items AS item
), months AS (
    SELECT evidence_type, last_day(collection_date) AS month_end FROM items
    UNION
    SELECT evidence_type, last_day(done) FROM items WHERE done IS NOT NULL
)
SELECT evidence_type, date_trunc('month', month_end)::DATE AS month_start,
       count(*) FILTER (last_day(collection_date) = month_end) AS collected,
       count(*) FILTER (last_day(done) = month_end) AS analysed,
       count(*) FILTER (collection_date <= month_end
                        AND (done IS NULL OR done > month_end)) AS backlog,
       avg(done - collection_date) FILTER (last_day(done) = month_end) AS avg_wait_days
FROM months JOIN items USING (evidence_type)
GROUP BY evidence_type, month_end
