-- uses: filings_by_lookback
SELECT cik, source_pos, seq, form, filing_date, accession_number, primary_document, filing_url
FROM filings_by_lookback WHERE years_back = 5
