-- uses: quarterly_flows
WITH flows AS (
    SELECT cik, end_date, sum(value) AS flow_sum FROM quarterly_flows
    WHERE metric IN ('ocf', 'icf', 'fcf') GROUP BY ALL HAVING count(*) = 3
), cash AS (
    SELECT cik, end_date, first(val ORDER BY priority, filed DESC, record_id DESC) AS val
    FROM valid_feed WHERE metric = 'cash' AND unit = 'USD' GROUP BY ALL
), deltas AS (
    SELECT cik, c.end_date, arg_max(c.val - p.val, p.end_date)::DECIMAL(38, 6) AS cash_delta
    FROM cash c JOIN cash p USING (cik) WHERE c.end_date - p.end_date BETWEEN 80 AND 100 GROUP BY ALL
), compared AS (
    SELECT *, abs(flow_sum - cash_delta) AS diff, greatest(abs(flow_sum), abs(cash_delta)) AS larger
    FROM flows LEFT JOIN deltas USING (cik, end_date)
)
SELECT cik, end_date, flow_sum, cash_delta, 100 * diff / nullif(larger, 0) AS diff_pct,
       CASE WHEN cash_delta IS NULL THEN 'cash_missing' WHEN larger = 0 THEN 'both_zero'
            WHEN 100 * diff > larger THEN 'failed' ELSE 'passed' END AS status
FROM compared
