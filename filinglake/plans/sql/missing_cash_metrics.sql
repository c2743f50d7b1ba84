-- uses: unreported_by_lookback
SELECT cik, array_to_string(unreported, ',') AS missing, len(unreported)::INT AS missing_count, annual_years
FROM unreported_by_lookback WHERE years_back = 5 AND len(unreported) > 0
