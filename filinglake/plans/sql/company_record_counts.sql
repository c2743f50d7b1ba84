-- uses: counts_by_lookback
SELECT * EXCLUDE (years_back) FROM counts_by_lookback WHERE years_back = 5
