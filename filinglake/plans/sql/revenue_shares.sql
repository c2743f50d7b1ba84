-- The positive lines, without totals, of the latest report that covers each year.
-- uses: revenue_disclosures
SELECT *, sum(value) OVER (PARTITION BY filing_url, kind, year) AS total
FROM revenue_disclosures WHERE value > 0 AND name NOT ILIKE 'total%'
QUALIFY dense_rank() OVER (PARTITION BY cik, kind, year ORDER BY filing_date DESC, filing_url DESC) = 1
