-- uses: filing_positions
SELECT cik, accession_number, form, filing_date, primary_document, min(fetched_at) OVER filing AS first_seen_at,
       max(fetched_at) OVER filing AS last_seen_at, count(DISTINCT fetch_id) OVER filing AS fetches
FROM filing_positions WHERE is_periodic AND filing_date IS NOT NULL AND filing_url IS NOT NULL
WINDOW filing AS (PARTITION BY cik, accession_number)
QUALIFY row_number() OVER (filing ORDER BY fetched_at DESC, fetch_id DESC, source_pos) = 1
