-- uses: requested_reports, filings_by_lookback
SELECT ticker, years_back, source_pos, cik, seq, form, filing_date, accession_number, filing_url
FROM requested_reports JOIN filings_by_lookback USING (cik, years_back)
