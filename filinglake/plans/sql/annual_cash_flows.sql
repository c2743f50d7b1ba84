-- uses: cash_years_by_lookback
SELECT cik, fiscal_year, ocf, icf, fcf, cash, capex, prior_year, cash_delta
FROM cash_years_by_lookback WHERE years_back = 5 AND complete
