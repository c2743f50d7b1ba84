SELECT fetch_id, cik, accession_folder, document_name, html IS NOT NULL AS has_html
FROM filing_documents WHERE http_status = 200
QUALIFY row_number() OVER (
    PARTITION BY cik, accession_folder, document_name ORDER BY fetched_at DESC, fetch_id DESC) = 1
