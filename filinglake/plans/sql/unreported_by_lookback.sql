-- The cash metrics that each company's annual facts never include.
-- uses: facts_by_lookback
WITH reported AS (
    SELECT years_back, cik, list(IF(fiscal_period = 'FY', metric, '')) AS metrics,
           count(DISTINCT fiscal_year) FILTER (fiscal_period = 'FY') AS annual_years
    FROM facts_by_lookback GROUP BY ALL
)
SELECT years_back, cik, annual_years,
       [m FOR m IN ['ocf', 'icf', 'fcf', 'capex', 'cash'] IF NOT list_contains(metrics, m)] AS unreported
FROM reported
