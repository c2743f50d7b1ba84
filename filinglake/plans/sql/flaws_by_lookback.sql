-- uses: filing_positions, metric_records, lookbacks
WITH flaws AS (
    SELECT 'submissions' AS source, cik, NULL AS tag, NULL AS pos, 'not_fetched' AS reason, NULL::DATE AS filed
    FROM (SELECT cik FROM submissions EXCEPT SELECT cik FROM submission_payloads)
    UNION ALL
    SELECT 'company_facts', cik, NULL, NULL, 'not_fetched', NULL
    FROM (SELECT cik FROM company_facts EXCEPT SELECT cik FROM facts_payloads)
    UNION ALL
    SELECT 'submissions', cik, NULL, NULL, 'unreadable', NULL FROM submission_payloads
    WHERE is_current AND payload IS NULL
    UNION ALL
    SELECT 'company_facts', cik, NULL, NULL, 'unreadable', NULL FROM facts_payloads WHERE is_current AND payload IS NULL
    UNION ALL
    SELECT 'submissions', cik, NULL, source_pos, IF(filing_date IS NULL, 'bad_date', 'missing_field'), filing_date
    FROM filing_positions WHERE is_current AND is_periodic AND (filing_date IS NULL OR filing_url IS NULL)
    UNION ALL
    SELECT 'company_facts', cik, metric_name, record_pos, 'bad_date', NULL
    FROM metric_records WHERE priority = 0 AND (filed_date IS NULL OR end_date IS NULL)
    UNION ALL
    SELECT 'company_facts', cik, metric_name, record_pos, 'missing_field', filed_date
    FROM metric_records WHERE priority = 0 AND filed_date IS NOT NULL AND end_date IS NOT NULL AND value IS NULL
)
SELECT * FROM flaws JOIN lookbacks ON filed IS NULL OR filed > cutoff
