-- uses: cash_years_by_lookback, unreported_by_lookback
WITH lacking AS (
    SELECT years_back, cik, 'missing_metrics' AS status,
           array_to_string([m FOR m IN unreported IF m != 'capex'], ',') AS missing
    FROM unreported_by_lookback WHERE unreported NOT IN ([], ['capex'])
), compared AS (
    SELECT years_back, cik, fiscal_year, prior_year, cash_delta, (ocf + icf + fcf)::DECIMAL(38, 6) AS flow_sum,
           abs(flow_sum - cash_delta) AS diff, greatest(abs(flow_sum), abs(cash_delta)) AS larger
    FROM cash_years_by_lookback ANTI JOIN lacking USING (years_back, cik) WHERE complete
)
SELECT *, 100 * diff / nullif(larger, 0) AS diff_pct,
       CASE WHEN prior_year IS NULL THEN 'first_year' WHEN cash_delta IS NULL THEN 'prior_missing'
            WHEN larger = 0 THEN 'both_zero' WHEN 100 * diff > larger THEN 'failed' ELSE 'passed' END AS status
FROM compared
UNION ALL BY NAME
SELECT * FROM lacking
