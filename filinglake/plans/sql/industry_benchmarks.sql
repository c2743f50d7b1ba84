-- uses: financial_ratios, company_industries
SELECT cik, fiscal_year, industry, net_margin, count(*) OVER peer_group AS peers,
       median(net_margin) OVER peer_group AS industry_median,
       rank() OVER (peer_group ORDER BY net_margin DESC) AS margin_rank,
       revenue / sum(revenue) OVER peer_group AS revenue_share
FROM financial_ratios JOIN annual_statements USING (cik, fiscal_year) JOIN company_industries USING (cik)
WHERE net_margin IS NOT NULL
WINDOW peer_group AS (PARTITION BY industry, fiscal_year)
