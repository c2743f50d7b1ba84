-- Every listing that may raise an alert. Each ticker and accession number raises one, from any of its listings.
-- uses: filing_positions, ticker_owners
WITH watched AS (
    SELECT ticker, cik, make_timestamp(epoch_us(min(requested_at)))::DATE AS watched_since
    FROM report_requests JOIN ticker_owners USING (ticker) GROUP BY ALL
)
SELECT ticker, accession_number, cik, watched_since, fetch_id, form, filing_date
FROM watched JOIN filing_positions USING (cik)
WHERE is_periodic AND filing_url IS NOT NULL AND filing_date >= watched_since
