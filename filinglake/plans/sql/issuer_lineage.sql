-- uses: registry_entries
WITH RECURSIVE held AS (
    SELECT DISTINCT padded_cik, ticker FROM registry_entries WHERE padded_cik IS NOT NULL
), reach(padded_cik, reached) AS (
    SELECT padded_cik, padded_cik FROM held
    UNION
    SELECT reach.padded_cik, b.padded_cik
    FROM reach JOIN held a ON a.padded_cik = reach.reached JOIN held b ON b.ticker = a.ticker
), members AS (
    SELECT padded_cik, min(reached) AS lineage_id FROM reach GROUP BY ALL
), sizes AS (
    SELECT lineage_id, count(DISTINCT padded_cik) AS companies, count(DISTINCT ticker) AS tickers
    FROM members JOIN held USING (padded_cik) GROUP BY ALL
)
SELECT padded_cik, lineage_id, companies, tickers FROM members JOIN sizes USING (lineage_id)
