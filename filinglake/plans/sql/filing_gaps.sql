-- uses: filing_index
WITH days AS (
    SELECT DISTINCT cik, filing_date FROM filing_index
    WHERE form IN ('10-K', '10-Q') AND filing_date <= DATE '2025-01-01'
)
SELECT cik, filing_date AS last_filed, lead(filing_date) OVER (PARTITION BY cik ORDER BY filing_date) AS next_filed,
       (coalesce(next_filed, DATE '2025-01-01') - filing_date)::INT AS gap_days
FROM days QUALIFY gap_days > 150
