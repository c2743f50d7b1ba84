-- uses: valid_feed
WITH days AS (
    SELECT cik, tag, unit, start_date, end_date, filed, arg_max(val, record_id) AS val
    FROM valid_feed WHERE metric IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT * FROM days
    QUALIFY val IS DISTINCT FROM lag(val) OVER (PARTITION BY cik, tag, unit, start_date, end_date ORDER BY filed)
)
SELECT cik, tag, unit, start_date, end_date, (row_number() OVER figure)::INT AS version, val, filed AS valid_from,
       lead(filed) OVER figure AS valid_to
FROM changes WINDOW figure AS (PARTITION BY cik, tag, unit, start_date, end_date ORDER BY filed)
