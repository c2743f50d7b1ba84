-- uses: requested_reports, missing_by_lookback, reconciled_by_lookback
WITH items AS (
    SELECT cik, years_back, kind AS item
    FROM reports_by_lookback JOIN revenue_table_rows USING (fetch_id)
    GROUP BY cik, years_back, kind, filing_url, row_pos
    UNION ALL SELECT cik, years_back, 'missing' FROM missing_by_lookback
    UNION ALL SELECT cik, years_back, status FROM reconciled_by_lookback
)
SELECT ticker, years_back, cik, count(*) FILTER (item = 'segment') AS segment_records,
       count(*) FILTER (item = 'geographic') AS geographic_records,
       count(*) FILTER (item = 'missing') AS missing_reports,
       count(*) FILTER (item = 'passed') AS checks, count(*) FILTER (item = 'failed') AS warnings
FROM requested_reports LEFT JOIN items USING (cik, years_back) WHERE cik IS NOT NULL GROUP BY ALL
