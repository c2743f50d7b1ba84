-- uses: valid_feed
WITH filings AS (
    SELECT cik, accn, min(received_at) AS facts_at FROM valid_feed WHERE form IN ('10-K', '10-K/A') GROUP BY ALL
), matched AS (
    SELECT *, (SELECT min(fetched_at) FROM filing_documents d
               WHERE http_status = 200 AND html != '' AND d.cik = f.cik
                 AND accession_folder = replace(accn, '-', '')) AS document_at
    FROM filings f
)
SELECT *, CASE WHEN document_at IS NULL THEN 'missing'
               WHEN epoch_us(document_at) - epoch_us(facts_at) > 168 * 3600000000 THEN 'late'
               ELSE 'on_time' END AS status
FROM matched
