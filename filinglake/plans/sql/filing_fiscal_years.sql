-- uses: filing_index, financial_facts
SELECT cik, source_pos, accession_number, i.form, filing_date, max(fiscal_year) AS fiscal_year,
       count(record_pos) AS fact_count
FROM filing_index i LEFT JOIN financial_facts USING (cik, accession_number) GROUP BY ALL
