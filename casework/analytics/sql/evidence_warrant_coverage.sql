SELECT evidence_id, item.case_id,
       count(*) FILTER (exp_date >= collection_date) AS warrants_in_force,
       max_by(warrant_id, (issue_date, warrant_id)) AS latest_warrant_id
FROM evidence_items AS item
LEFT JOIN warrant ON warrant.case_id = item.case_id AND issue_date <= collection_date
GROUP BY ALL
