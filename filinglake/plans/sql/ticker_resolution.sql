-- uses: ticker_owners
SELECT r.request_id, r.ticker,
       CASE WHEN o.ticker IS NULL THEN 'unknown' WHEN o.cik IS NULL THEN 'no_cik' ELSE 'resolved' END AS status,
       lpad(o.cik::VARCHAR, greatest(10, length(o.cik::VARCHAR))::INT, '0') AS padded_cik, o.title AS company_name,
       (SELECT count(DISTINCT c.cik) FROM company_tickers c WHERE c.ticker = r.ticker) AS candidates
FROM report_requests r LEFT JOIN ticker_owners o ON o.ticker = r.ticker
