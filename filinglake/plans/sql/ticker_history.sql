-- uses: registry_entries
WITH held AS (
    SELECT DISTINCT ticker, padded_cik, snapshot_date FROM registry_entries
    WHERE ticker IS NOT NULL AND padded_cik IS NOT NULL
), absent AS (
    SELECT * FROM (SELECT DISTINCT ticker, padded_cik FROM held), (SELECT DISTINCT snapshot_date FROM held)
    EXCEPT SELECT * FROM held
)
SELECT h.ticker, h.padded_cik, min(h.snapshot_date) AS valid_from, a.snapshot_date AS valid_to,
       count(*)::INT AS snapshots
FROM held h
ASOF LEFT JOIN absent a ON a.ticker = h.ticker AND a.padded_cik = h.padded_cik AND h.snapshot_date < a.snapshot_date
GROUP BY ALL
