-- uses: filings_by_lookback, current_documents
SELECT years_back, f.cik, filing_url, max(filing_date) AS filing_date, d.fetch_id, has_html
FROM filings_by_lookback f
LEFT JOIN current_documents d
    ON d.cik = f.cik AND accession_folder = replace(accession_number, '-', '') AND document_name = primary_document
WHERE form IN ('10-K', '10-K/A') GROUP BY ALL
