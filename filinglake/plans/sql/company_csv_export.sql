-- uses: batch_ledger, filing_index, financial_facts, quality_report
WITH exported AS (
    SELECT ticker, cik, unnest(['filings', 'financial', 'quality_report']) AS dataset
    FROM ticker_owners WHERE ticker IN (SELECT ticker FROM batch_ledger WHERE status = 'success')
), contents AS (
    SELECT cik, 'financial' AS dataset, seq, value FROM financial_facts
    UNION ALL SELECT cik, 'filings', seq, NULL FROM filing_index
    UNION ALL SELECT cik, 'quality_report', seq, NULL FROM quality_report
)
SELECT ticker, dataset, lpad(cik::VARCHAR, greatest(10, length(cik::VARCHAR))::INT, '0') AS padded_cik,
       count(seq) AS row_count, sum(value) AS value_sum
FROM exported LEFT JOIN contents USING (cik, dataset) GROUP BY ALL
