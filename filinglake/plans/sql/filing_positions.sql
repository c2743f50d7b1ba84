-- Every position of every successful download's filing list.
-- uses: submission_payloads
WITH lists AS (
    SELECT * EXCLUDE (payload), payload -> '$.filings.recent' AS recent FROM submission_payloads
), positions AS (
    SELECT * EXCLUDE (recent),
           (generate_subscripts(recent ->> '$.form[*]', 1) - 1)::INT AS source_pos,
           unnest(recent ->> '$.form[*]') AS form,
           unnest(recent ->> '$.filingDate[*]') AS filed,
           unnest(recent ->> '$.reportDate[*]') AS period,
           unnest(recent ->> '$.accessionNumber[*]') AS accession_number,
           unnest(recent ->> '$.primaryDocument[*]') AS primary_document
    FROM lists
)
SELECT * EXCLUDE (filed, period),
       CASE WHEN regexp_full_match(filed, '\d{4}-\d\d?-\d\d?') THEN try_cast(filed AS DATE) END AS filing_date,
       CASE WHEN regexp_full_match(period, '\d{4}-\d\d?-\d\d?') THEN try_cast(period AS DATE) END AS report_date,
       form IN ('10-K', '10-K/A', '10-Q', '10-Q/A') AS is_periodic,
       'https://www.sec.gov/Archives/edgar/data/' || cik || '/' || replace(accession_number, '-', '')
           || '/' || primary_document AS filing_url
FROM positions WHERE form IS NOT NULL
