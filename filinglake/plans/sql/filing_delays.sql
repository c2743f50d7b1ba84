-- uses: filings_by_lookback
WITH delays AS (
    SELECT form, year(report_date)::INT AS report_year, (filing_date - report_date)::INT AS delay
    FROM filings_by_lookback WHERE years_back = 5 AND form IN ('10-K', '10-Q')
    QUALIFY row_number() OVER (PARTITION BY cik, accession_number ORDER BY source_pos) = 1
)
SELECT form, report_year, count(*) AS filings, count(*) FILTER (delay > IF(form = '10-K', 90, 45)) AS late_filings,
       avg(delay) AS mean_delay, list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_delay
FROM delays WHERE delay >= 0 GROUP BY form, report_year
