-- uses: valid_feed
WITH closing AS (
    SELECT * FROM valid_feed
    WHERE metric IS NOT NULL AND fp = 'FY' AND fy IS NOT NULL AND unit = IF(metric = 'eps', 'USD/shares', 'USD')
      AND (start_date IS NULL OR days BETWEEN 350 AND 380)
    QUALIFY end_date = max(end_date) OVER (PARTITION BY cik, fy)
), best AS (
    SELECT cik, fy AS fiscal_year, end_date AS period_end, metric, val FROM closing
    QUALIFY row_number() OVER (PARTITION BY cik, fy, metric ORDER BY priority, filed DESC, record_id DESC) = 1
)
PIVOT best
ON metric IN ('revenue', 'operating_income', 'net_income', 'eps', 'assets', 'liabilities', 'equity',
              'ocf', 'icf', 'fcf', 'capex', 'cash')
USING max(val)
