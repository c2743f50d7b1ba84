-- uses: quality_report, facts_payloads
SELECT cik, seq, rule, fiscal_year, status, message, fetch_id,
       IF(fetched_at < TIMESTAMPTZ '2024-10-01 00:00:00+00', 1, 2) AS run_no
FROM quality_report JOIN facts_payloads USING (cik) WHERE is_current
