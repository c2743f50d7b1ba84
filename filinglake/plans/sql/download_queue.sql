-- uses: fetch_manifest, filing_index
WITH tries AS (
    SELECT 'submissions' AS source, cik, '' AS document, fetched_at, fetch_id, http_status, NULL AS html FROM submissions
    UNION ALL
    SELECT 'company_facts', cik, '', fetched_at, fetch_id, http_status, NULL FROM company_facts
    UNION ALL
    SELECT 'filing_documents', cik, accession_folder || '/' || document_name, fetched_at, fetch_id, http_status, html
    FROM filing_documents
), held AS (
    SELECT cik, document FROM tries WHERE source = 'filing_documents' AND http_status = 200
    QUALIFY row_number() OVER (PARTITION BY cik, document ORDER BY fetched_at DESC, fetch_id DESC) = 1 AND html != ''
), due AS (
    SELECT 'https://www.sec.gov/files/company_tickers.json' AS url, 'registry' AS source, NULL AS cik, '' AS document
    UNION
    SELECT submissions_url, 'submissions', cik, '' FROM fetch_manifest JOIN company_tickers USING (entry_no)
    WHERE submissions_due
    UNION
    SELECT facts_url, 'company_facts', cik, '' FROM fetch_manifest JOIN company_tickers USING (entry_no) WHERE facts_due
    UNION
    SELECT filing_url, 'filing_documents', cik, replace(accession_number, '-', '') || '/' || primary_document
    FROM filing_index WHERE form IN ('10-K', '10-K/A') AND primary_document != ''
), counted AS (
    SELECT url, source, cik, count(fetch_id) AS attempts,
           last(http_status ORDER BY fetched_at, fetch_id) AS last_status
    FROM (FROM due ANTI JOIN held USING (cik, document)) LEFT JOIN tries USING (source, cik, document)
    GROUP BY url, source, cik
)
SELECT *, row_number() OVER (ORDER BY source != 'registry', attempts, url) AS seq, (seq - 1) // 10 AS start_second
FROM counted
