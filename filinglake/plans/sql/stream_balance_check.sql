-- uses: valid_feed
WITH sheets AS (
    SELECT cik, accn, unit, end_date,
           first(val ORDER BY priority, record_id DESC) FILTER (metric = 'assets') AS assets,
           first(val ORDER BY priority, record_id DESC) FILTER (metric = 'liabilities') AS liabilities,
           first(val ORDER BY priority, record_id DESC) FILTER (metric = 'equity') AS equity
    FROM valid_feed GROUP BY ALL
)
SELECT *, (assets - liabilities - equity)::DECIMAL(38, 6) AS diff,
       IF(assets = 0, 0, abs(100 * diff / assets)) AS diff_pct,
       IF(assets != 0 AND 100 * abs(diff) > abs(assets), 'failed', 'passed') AS status
FROM sheets WHERE diff IS NOT NULL
