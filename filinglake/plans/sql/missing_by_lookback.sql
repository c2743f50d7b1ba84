-- uses: reports_by_lookback
WITH expected AS (
    SELECT *, unnest(IF(has_html, ['segment', 'geographic'], ['error'])) AS kind FROM reports_by_lookback
)
SELECT years_back, filing_url, kind AS type, cik, filing_date,
       CASE WHEN fetch_id IS NULL THEN 'The document was never downloaded successfully.'
            WHEN NOT has_html THEN 'The download holds no document.' END AS error
FROM expected ANTI JOIN revenue_table_locations USING (fetch_id, kind)
