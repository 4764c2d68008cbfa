WITH steps AS (
    SELECT lag(custody_id) OVER chain AS earlier, custody_id AS later,
           (epoch_us(scanned_at) - epoch_us(lag(scanned_at) OVER chain)) / 3600e6 AS hours
    FROM ${transfers}
    WHERE evidence_id IS NOT NULL
    WINDOW chain AS (PARTITION BY evidence_id ORDER BY scanned_at, custody_id)
), signers AS (
    SELECT DISTINCT custody_id, did FROM ${signatures} JOIN personnel USING (personnel_id)
)
SELECT giver.did AS from_did, taker.did AS to_did, count(*) AS handovers, avg(hours) AS avg_hours
FROM steps
JOIN signers AS giver ON giver.custody_id = earlier
JOIN signers AS taker ON taker.custody_id = later
GROUP BY ALL
HAVING from_did <> to_did
