-- uses: submission_payloads, facts_payloads
SELECT entry_no, lpad(cik::VARCHAR, greatest(10, length(cik::VARCHAR))::INT, '0') AS padded_cik,
       'https://data.sec.gov/submissions/CIK' || padded_cik || '.json' AS submissions_url,
       'https://data.sec.gov/api/xbrl/companyfacts/CIK' || padded_cik || '.json' AS facts_url,
       ticker || '_' || padded_cik AS export_prefix,
       cik NOT IN (SELECT cik FROM submission_payloads WHERE is_current AND payload IS NOT NULL) AS submissions_due,
       cik NOT IN (SELECT cik FROM facts_payloads WHERE is_current AND payload IS NOT NULL) AS facts_due
FROM company_tickers WHERE cik IS NOT NULL
