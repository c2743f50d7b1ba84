-- uses: ticker_owners
SELECT DISTINCT ticker, coalesce(years_back, 5) AS years_back, cik, title AS company_name
FROM report_requests LEFT JOIN ticker_owners USING (ticker) WHERE ticker IS NOT NULL
