-- uses: filing_positions
SELECT cik, source_pos, form, filing_date, accession_number, primary_document, filing_url, report_date,
       CASE WHEN NOT is_periodic OR filing_date <= DATE '2020-01-03' THEN 'ignored'
            WHEN filing_date IS NULL THEN 'bad_date'
            WHEN filing_url IS NULL THEN 'missing_field'
            ELSE 'accepted' END AS outcome
FROM filing_positions WHERE is_current
