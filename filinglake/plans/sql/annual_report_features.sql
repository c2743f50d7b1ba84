-- uses: valid_feed
WITH records AS (
    SELECT *, end_date = max(end_date) OVER (PARTITION BY cik, accn) AS closing FROM valid_feed
    WHERE metric IS NOT NULL AND unit = 'USD' AND form = '10-K' AND (start_date IS NULL OR days BETWEEN 350 AND 380)
), reports AS (
    SELECT cik, accn, max(fy) AS fiscal_year, max(filed) AS filed, max(end_date) AS period_end,
           first(val ORDER BY priority, record_id DESC) FILTER (closing AND metric = 'assets') AS assets,
           first(val ORDER BY priority, record_id DESC) FILTER (closing AND metric = 'liabilities') AS liabilities,
           first(val ORDER BY priority, record_id DESC) FILTER (closing AND metric = 'net_income') AS net_income,
           first(val ORDER BY priority, record_id DESC) FILTER (closing AND metric = 'ocf') AS ocf
    FROM records GROUP BY cik, accn
)
SELECT cik, accn, fiscal_year, filed, period_end, (filed - period_end)::INT AS delay_days, ln(size) AS log_assets,
       net_income / size AS return_on_assets, liabilities / size AS leverage, (net_income - ocf) / size AS accruals,
       (SELECT count(DISTINCT a.accn) FROM valid_feed a
        WHERE a.cik = r.cik AND a.form LIKE '%/A' AND a.filed < r.filed) AS prior_amendments
FROM (SELECT *, IF(assets > 0, assets, NULL) AS size FROM reports) r
