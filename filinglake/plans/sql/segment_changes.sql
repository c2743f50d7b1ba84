-- uses: revenue_disclosures
WITH names AS (
    SELECT DISTINCT cik, filing_date, filing_url, regexp_replace(lower(name), '[^\p{L}\p{Nd}]', '', 'g') AS name_key
    FROM revenue_disclosures WHERE kind = 'segment' AND name NOT ILIKE 'total%'
), filings AS (
    SELECT *, lag(filing_url) OVER (PARTITION BY cik ORDER BY filing_date, filing_url) AS previous_url
    FROM (SELECT DISTINCT cik, filing_date, filing_url FROM names)
)
SELECT f.filing_url, name_key, f.cik, f.filing_date, previous_url,
       IF(bool_or(n.filing_url = previous_url), 'dropped', 'added') AS change
FROM filings f JOIN names n ON n.cik = f.cik AND n.filing_url IN (f.filing_url, previous_url)
WHERE previous_url IS NOT NULL GROUP BY ALL HAVING count(*) = 1
