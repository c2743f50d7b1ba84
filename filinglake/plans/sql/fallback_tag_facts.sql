-- uses: metric_records
SELECT cik, metric_name, record_pos, metric, priority, value, unit, fiscal_year, fiscal_period, filed_date, end_date
FROM metric_records
WHERE value IS NOT NULL AND end_date IS NOT NULL AND filed_date > DATE '2020-01-03'
QUALIFY priority = min(priority) OVER (PARTITION BY cik, metric, fiscal_year, fiscal_period)
