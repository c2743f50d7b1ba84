-- uses: balances_by_lookback
SELECT * EXCLUDE (years_back) FROM balances_by_lookback WHERE years_back = 5
