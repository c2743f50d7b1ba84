-- uses: financial_facts
SELECT cik, metric_name, record_pos, metric, value, unit, fiscal_year, form, filed_date, end_date
FROM financial_facts WHERE fiscal_period = 'FY' AND fiscal_year IS NOT NULL
