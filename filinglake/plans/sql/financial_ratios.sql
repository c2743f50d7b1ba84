-- uses: annual_statements
SELECT cik, fiscal_year,
       IF(revenue > 0, operating_income / revenue, NULL) AS operating_margin,
       IF(revenue > 0, net_income / revenue, NULL) AS net_margin,
       IF(assets > 0, net_income / assets, NULL) AS return_on_assets,
       IF(equity > 0, net_income / equity, NULL) AS return_on_equity,
       IF(assets > 0, liabilities / assets, NULL) AS leverage,
       IF(assets > 0, (net_income - ocf) / assets, NULL) AS accruals,
       (ocf - abs(capex))::DECIMAL(38, 6) AS free_cash
FROM annual_statements
