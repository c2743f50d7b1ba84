SELECT table_name, cik, count(*) AS row_count, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (
    SELECT 'submissions' AS table_name, cik, body FROM submissions
    UNION ALL SELECT 'company_facts', cik, body FROM company_facts
    UNION ALL SELECT 'filing_documents', cik, html FROM filing_documents
    UNION ALL SELECT 'report_exhibits', cik, html FROM report_exhibits
    UNION ALL SELECT 'fact_feed', cik, NULL FROM fact_feed
)
GROUP BY ALL
