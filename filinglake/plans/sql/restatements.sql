-- uses: valid_feed
WITH filings AS (
    SELECT * FROM valid_feed WHERE metric IS NOT NULL AND unit = 'USD' AND days BETWEEN 350 AND 380
    QUALIFY row_number() OVER (PARTITION BY cik, tag, start_date, end_date, accn ORDER BY record_id DESC) = 1
), figures AS (
    SELECT cik, tag, start_date, end_date, metric, count(*) AS versions,
           first(val ORDER BY filed, accn) AS original_value, last(val ORDER BY filed, accn) AS latest_value,
           min(filed) AS original_filed, max(filed) AS latest_filed,
           list(val) FILTER (form LIKE '%/A') AS amended_values
    FROM filings GROUP BY ALL
)
SELECT * EXCLUDE (amended_values), 100 * (latest_value - original_value) / nullif(abs(original_value), 0) AS change_pct,
       coalesce(list_contains(amended_values, latest_value), false) AS amended
FROM figures WHERE latest_value != original_value
