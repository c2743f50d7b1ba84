-- uses: requested_reports, counts_by_lookback, findings_by_lookback
WITH successes AS (
    SELECT cik, years_back, filings_count, financial_records, count(*) FILTER (type = 'check') AS checks,
           count(*) FILTER (type = 'warning') AS warnings, count(*) FILTER (type = 'error') AS errors
    FROM counts_by_lookback LEFT JOIN findings_by_lookback USING (cik, years_back)
    WHERE rejected = 0 AND financial_records > 0 GROUP BY ALL
)
SELECT ticker, years_back, cik, company_name,
       CASE WHEN cik IS NULL THEN 'unresolved' WHEN checks IS NULL THEN 'failed' ELSE 'success' END AS status,
       filings_count, financial_records, checks, warnings, errors
FROM requested_reports LEFT JOIN successes USING (cik, years_back)
