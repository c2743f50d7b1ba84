-- uses: rollforwards_by_lookback
SELECT cik, fiscal_year, status, missing, prior_year, flow_sum, cash_delta, diff, diff_pct
FROM rollforwards_by_lookback WHERE years_back = 5
