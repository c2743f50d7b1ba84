-- uses: missing_by_lookback
SELECT * EXCLUDE (years_back) FROM missing_by_lookback WHERE years_back = 5
