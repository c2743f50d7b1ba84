-- uses: filing_index
SELECT cik, seq, form, filing_date, filing_url, count(*) OVER (PARTITION BY cik) AS filings_count
FROM filing_index QUALIFY seq <= 10
