-- uses: filing_index, financial_facts, valid_feed, current_documents
WITH mentions AS (
    SELECT 'list' AS source, cik, accession_number, form, filing_date FROM filing_index
    UNION ALL SELECT 'facts', cik, accession_number, form, filed_date FROM financial_facts
    UNION ALL SELECT 'feed', cik, accn, form, filed FROM valid_feed WHERE filed > DATE '2020-01-03'
), reports AS (
    SELECT cik, accession_number, min(form) AS form, min(filing_date) AS filing_date,
           count(*) FILTER (source = 'list') AS listings, count(*) FILTER (source = 'facts') AS payload_facts,
           count(*) FILTER (source = 'feed') AS feed_records
    FROM mentions WHERE accession_number IS NOT NULL AND form IN ('10-K', '10-K/A', '10-Q', '10-Q/A')
    GROUP BY cik, accession_number
), fetch_days AS (
    SELECT source, cik, make_timestamp(epoch_us(fetched_at))::DATE AS day
    FROM (SELECT 'list' AS source, * FROM submissions UNION ALL SELECT 'facts', * FROM company_facts)
    WHERE http_status = 200
), traced AS (
    SELECT r.*,
           EXISTS (FROM current_documents d JOIN filing_documents f USING (fetch_id)
                   WHERE d.cik = r.cik AND d.accession_folder = replace(accession_number, '-', '') AND html != '')
               AS has_document,
           EXISTS (FROM fetch_days f WHERE source = 'list' AND f.cik = r.cik AND day > filing_date) AS fresh_list,
           EXISTS (FROM fetch_days f WHERE source = 'facts' AND f.cik = r.cik AND day > filing_date) AS fresh_facts
    FROM reports r
)
SELECT * EXCLUDE (fresh_list, fresh_facts),
       CASE WHEN listings = 0 AND NOT fresh_list THEN 'list_stale'
            WHEN listings = 0 THEN 'unlisted'
            WHEN payload_facts = 0 AND NOT fresh_facts THEN 'facts_stale'
            WHEN payload_facts = 0 THEN 'no_facts'
            WHEN feed_records = 0 THEN 'not_in_feed'
            WHEN form IN ('10-K', '10-K/A') AND NOT has_document THEN 'no_document'
            ELSE 'complete' END AS status
FROM traced
