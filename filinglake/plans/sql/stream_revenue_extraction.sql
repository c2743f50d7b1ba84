-- uses: current_documents, revenue_table_rows
SELECT cik, accession_folder, document_name, kind, row_pos, year, fetch_id, name, value
FROM current_documents JOIN revenue_table_rows USING (fetch_id)
