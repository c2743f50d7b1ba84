-- Every year with an annual fact, with its latest filed cash metrics.
-- uses: facts_by_lookback
WITH latest AS (
    SELECT * FROM facts_by_lookback WHERE fiscal_period = 'FY' AND fiscal_year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY years_back, cik, fiscal_year, metric ORDER BY filed_date DESC, end_date DESC, record_pos DESC) = 1
), years AS (
    SELECT years_back, cik, fiscal_year, max(value) FILTER (metric = 'ocf') AS ocf,
           max(value) FILTER (metric = 'icf') AS icf, max(value) FILTER (metric = 'fcf') AS fcf,
           max(value) FILTER (metric = 'cash') AS cash, max(value) FILTER (metric = 'capex') AS capex,
           count(*) FILTER (metric IN ('ocf', 'icf', 'fcf', 'cash')) = 4 AS complete
    FROM latest GROUP BY ALL
)
SELECT y.*, p.fiscal_year AS prior_year, IF(p.complete, y.cash - p.cash, NULL)::DECIMAL(38, 6) AS cash_delta,
       p.capex AS prior_capex
FROM years y ASOF LEFT JOIN years p ON p.years_back = y.years_back AND p.cik = y.cik AND y.fiscal_year > p.fiscal_year
