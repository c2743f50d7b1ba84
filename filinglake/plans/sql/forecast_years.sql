-- The rows of earnings_forecast, without the model's forecast.
-- uses: financial_ratios
WITH returns AS (
    SELECT cik, fiscal_year, least(greatest(return_on_assets, -1), 1) AS roa
    FROM financial_ratios WHERE return_on_assets IS NOT NULL
)
SELECT y.cik, y.fiscal_year, y.roa AS current_roa, n.roa AS next_roa
FROM returns y LEFT JOIN returns n ON n.cik = y.cik AND n.fiscal_year = y.fiscal_year + 1
WHERE y.fiscal_year >= 2022
