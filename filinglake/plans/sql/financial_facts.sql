-- uses: facts_by_lookback
SELECT cik, metric_name, record_pos, seq, metric, value, unit, fiscal_year, fiscal_period, form, filed_date, end_date,
       frame, accession_number
FROM facts_by_lookback WHERE years_back = 5
