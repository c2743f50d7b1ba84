-- uses: reports_by_lookback
SELECT cik, filing_url, filing_date, fetch_id FROM reports_by_lookback WHERE years_back = 5
