-- uses: ticker_owners, company_record_counts
WITH entries AS (
    SELECT e.*, financial_records, filings_count,
           CASE WHEN o.cik IS NULL THEN 'unresolved' WHEN c.cik IS NULL THEN 'missing_input'
                WHEN rejected > 0 THEN 'bad_input' WHEN financial_records = 0 THEN 'no_facts' END AS error
    FROM company_tickers e
    LEFT JOIN ticker_owners o ON o.ticker = e.ticker
    LEFT JOIN company_record_counts c ON c.cik = o.cik
)
SELECT entry_no, ticker, lpad(cik::VARCHAR, greatest(10, length(cik::VARCHAR))::INT, '0') AS padded_cik,
       title AS company_name, IF(error IS NULL, 'success', 'failed') AS status, error,
       IF(error IS NULL, financial_records, NULL) AS financial_records,
       IF(error IS NULL, filings_count, NULL) AS filings_count
FROM entries
