-- uses: financial_facts
SELECT cik, metric_name, record_pos, row_number() OVER (PARTITION BY cik ORDER BY f.seq)::INT AS seq, metric, value,
       fiscal_year, fiscal_period, filed_date, end_date
FROM financial_facts f WHERE unit = 'USD'
