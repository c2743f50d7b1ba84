-- uses: quality_report, company_industries
WITH checked AS (
    SELECT cik, rule, fiscal_year, status, coalesce(industry, 'unknown') AS industry
    FROM quality_report LEFT JOIN company_industries USING (cik) WHERE status IN ('passed', 'both_zero', 'failed')
)
SELECT rule, ['industry_year', 'industry', 'year', 'all'][grouping(industry, fiscal_year) + 1] AS level, industry,
       fiscal_year, count(*) AS checked, count(*) FILTER (status = 'failed') AS failed,
       count(DISTINCT cik) AS companies,
       avg((status = 'failed')::INT) AS failure_rate
FROM checked GROUP BY rule, CUBE (industry, fiscal_year)
