-- uses: facts_by_lookback
WITH sheets AS (
    SELECT years_back, cik, fiscal_year,
           first(value ORDER BY record_pos) FILTER (metric = 'assets') AS assets,
           first(value ORDER BY record_pos) FILTER (metric = 'liabilities') AS liabilities,
           first(value ORDER BY record_pos) FILTER (metric = 'equity') AS equity
    FROM facts_by_lookback WHERE fiscal_period = 'FY' AND fiscal_year IS NOT NULL GROUP BY ALL
)
SELECT *, (assets - liabilities - equity)::DECIMAL(38, 6) AS diff,
       IF(assets = 0, 0, abs(100 * diff / assets)) AS diff_pct,
       IF(assets != 0 AND 100 * abs(diff) > abs(assets), 'failed', 'passed') AS status
FROM sheets WHERE diff IS NOT NULL
