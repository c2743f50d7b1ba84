-- uses: annual_statements
SELECT y.cik, y.fiscal_year,
       IF(p.revenue > 0, (y.revenue - p.revenue) / p.revenue, NULL) AS revenue_growth,
       IF(p.assets > 0, (y.assets - p.assets) / p.assets, NULL) AS asset_growth,
       (y.ocf - p.ocf)::DECIMAL(38, 6) AS ocf_change,
       IF(y.revenue > 0 AND b.revenue > 0, cbrt(y.revenue / b.revenue) - 1, NULL) AS revenue_cagr
FROM annual_statements y
LEFT JOIN annual_statements p ON p.cik = y.cik AND p.fiscal_year = y.fiscal_year - 1
LEFT JOIN annual_statements b ON b.cik = y.cik AND b.fiscal_year = y.fiscal_year - 3
