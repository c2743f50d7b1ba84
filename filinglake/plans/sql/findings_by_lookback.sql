-- uses: balances_by_lookback, rollforwards_by_lookback
WITH findings AS (
    SELECT years_back, cik, 'balance_sheet' AS rule, fiscal_year, status, -fiscal_year AS place,
           'FY' || fiscal_year || ': Assets balance check ' || IF(
               status = 'passed', status,
               format('failed. Difference: ${:,.0f} ({:.2f}%)', diff::DOUBLE, diff_pct)) AS message
    FROM balances_by_lookback
    UNION ALL
    SELECT years_back, cik, 'cash_rollforward', fiscal_year, status, fiscal_year, coalesce(
        'Missing required cashflow metrics: [''' || replace(missing, ',', ''', ''') || ''']',
        'FY' || fiscal_year || ': Cashflow balance check ' || CASE status
            WHEN 'first_year' THEN 'skipped - First year, no prior cash balance'
            WHEN 'prior_missing' THEN 'skipped - Previous year (' || prior_year || ') data missing'
            WHEN 'both_zero' THEN 'passed (both values are zero)'
            ELSE format('{}. OCF+ICF+FCF: ${:,.0f}, ΔCash: ${:,.0f}, Difference: ${:,.0f} ({:.2f}%)',
                        status, flow_sum::DOUBLE, cash_delta::DOUBLE, diff::DOUBLE, diff_pct) END)
    FROM rollforwards_by_lookback
)
SELECT *, CASE WHEN status IN ('passed', 'both_zero') THEN 'check'
               WHEN status = 'missing_metrics' THEN 'error' ELSE 'warning' END AS type
FROM findings
