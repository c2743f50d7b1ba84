-- uses: revenue_disclosures
WITH figures AS (
    SELECT filing_url, kind, regexp_replace(lower(name), '[^\p{L}\p{Nd}]', '', 'g') AS name_key, year, cik, filing_date,
           sum(value) AS value
    FROM revenue_disclosures GROUP BY ALL
)
SELECT filing_url, kind, name_key, year, cik, lag(filing_url) OVER reports AS previous_url,
       lag(value) OVER reports AS previous_value, value,
       100 * (value - previous_value) / nullif(abs(previous_value), 0) AS change_pct
FROM figures
WINDOW reports AS (PARTITION BY cik, kind, name_key, year ORDER BY filing_date, filing_url)
QUALIFY value != previous_value
