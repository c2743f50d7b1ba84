-- uses: financial_ratios, annual_growth
WITH latest AS (
    SELECT cik, fiscal_year, free_cash, least(greatest(coalesce(revenue_cagr, 0), -0.05), 0.15) AS growth
    FROM financial_ratios JOIN annual_growth USING (cik, fiscal_year) WHERE free_cash IS NOT NULL
    QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY cik)
)
SELECT cik, discount_pct, fiscal_year, free_cash, growth,
       sum(free_cash * pow(1 + growth, t) * IF(t = 5, 1 + 1.02 / (discount_pct / 100 - 0.02), 1)
           / pow(1 + discount_pct / 100, t)) AS present_value
FROM latest, (VALUES (8), (10), (12)) rates(discount_pct), range(1, 6) years(t)
WHERE free_cash > 0 GROUP BY ALL
