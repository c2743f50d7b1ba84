-- uses: filings_by_lookback
SELECT a.cik, a.source_pos, a.accession_number, a.form, a.report_date, o.accession_number AS original_accession,
       (a.filing_date - o.filing_date)::INT AS days_after
FROM filings_by_lookback a
LEFT JOIN filings_by_lookback o ON o.years_back = a.years_back AND o.cik = a.cik AND o.form || '/A' = a.form
    AND o.report_date = a.report_date AND o.filing_date <= a.filing_date
WHERE a.years_back = 5 AND a.form LIKE '%/A'
QUALIFY row_number() OVER (PARTITION BY a.cik, a.source_pos ORDER BY o.filing_date DESC, o.source_pos) = 1
