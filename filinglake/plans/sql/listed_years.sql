-- uses: cash_years_by_lookback
SELECT cik, fiscal_year, prior_year, complete FROM cash_years_by_lookback WHERE years_back = 5
