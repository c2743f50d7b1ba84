-- uses: revenue_disclosures
SELECT filing_url, kind, year, cik, sum(value) AS disclosed_total FROM revenue_disclosures GROUP BY ALL
