SELECT month_start, metric, total
FROM (
    UNPIVOT ${figures_by_month}
    ON evidence_collected AS "Evidence Collected", evidence_analyzed AS "Evidence Analyzed",
       warrants_issued AS "Warrants Issued"
    INTO NAME metric VALUE total
)
WHERE total > 0
