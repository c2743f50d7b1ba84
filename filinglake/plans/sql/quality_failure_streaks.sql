-- uses: balance_sheet_check, cash_rollforward_check
WITH failures AS (
    SELECT cik, 'balance_sheet' AS rule, fiscal_year, diff_pct FROM balance_sheet_check WHERE status = 'failed'
    UNION ALL
    SELECT cik, 'cash_rollforward', fiscal_year, diff_pct FROM cash_rollforward_check WHERE status = 'failed'
), starts AS (
    SELECT f.* FROM failures f
    ANTI JOIN failures p ON p.cik = f.cik AND p.rule = f.rule AND p.fiscal_year = f.fiscal_year - 1
)
SELECT f.cik, f.rule, s.fiscal_year AS first_year, max(f.fiscal_year) AS last_year, count(*)::INT AS years,
       max(f.diff_pct) AS worst_diff_pct
FROM failures f ASOF JOIN starts s ON s.cik = f.cik AND s.rule = f.rule AND f.fiscal_year >= s.fiscal_year
GROUP BY ALL HAVING count(*) >= 2
