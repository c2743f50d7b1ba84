-- The first registry entry of each ticker.
SELECT ticker, cik, title FROM company_tickers
WHERE ticker IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY entry_no) = 1
