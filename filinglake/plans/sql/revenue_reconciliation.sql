-- uses: reconciled_by_lookback
SELECT * EXCLUDE (years_back) FROM reconciled_by_lookback WHERE years_back = 5
