-- uses: cash_years_by_lookback, missing_cash_metrics
WITH compared AS (
    SELECT *, (ocf - abs(capex))::DECIMAL(38, 6) AS after_capex, abs(after_capex - fcf) AS gap,
           greatest(abs(after_capex), abs(fcf)) AS larger,
           CASE WHEN capex IS NULL THEN 'missing_capex' WHEN prior_year IS NULL THEN 'first_year'
                WHEN cash_delta IS NULL OR prior_capex IS NULL THEN 'prior_missing' WHEN larger = 0 THEN 'both_zero'
                WHEN 100 * gap > larger THEN 'failed' ELSE 'passed' END AS status,
           status IN ('failed', 'passed') AS judged
    FROM cash_years_by_lookback ANTI JOIN missing_cash_metrics USING (cik) WHERE years_back = 5 AND complete
)
SELECT cik, fiscal_year, status, NULL::VARCHAR AS missing, after_capex, fcf, IF(judged, cash_delta, NULL) AS cash_delta,
       IF(judged, gap, NULL) AS diff, IF(judged, 100 * gap / larger, NULL) AS diff_pct
FROM compared
UNION ALL BY NAME
SELECT cik, 'missing_metrics' AS status, missing FROM missing_cash_metrics
