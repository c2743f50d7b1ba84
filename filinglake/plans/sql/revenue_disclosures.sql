-- uses: annual_report_documents, revenue_table_rows
SELECT filing_url, kind, row_pos, year, cik, filing_date, source_section, name, value
FROM annual_report_documents JOIN revenue_table_rows USING (fetch_id)
JOIN revenue_table_locations USING (fetch_id, kind)
