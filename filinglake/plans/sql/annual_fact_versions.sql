-- uses: annual_facts
SELECT cik, fiscal_year, metric, count(*) OVER figure AS versions,
       first(value) OVER (figure ORDER BY record_pos) AS first_listed_value,
       first(end_date) OVER (figure ORDER BY record_pos) AS first_end_date,
       value AS latest_value, end_date AS latest_end_date, filed_date AS latest_filed_date, form AS latest_form,
       first_listed_value != value AS differs
FROM annual_facts
WINDOW figure AS (PARTITION BY cik, fiscal_year, metric)
QUALIFY row_number() OVER (figure ORDER BY filed_date DESC, end_date DESC, record_pos DESC) = 1
