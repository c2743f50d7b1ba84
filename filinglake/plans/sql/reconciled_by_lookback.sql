-- uses: reports_by_lookback, revenue_table_rows, facts_by_lookback
WITH totals AS (
    SELECT years_back, filing_url, kind, year, cik, sum(value) AS disclosed_total
    FROM reports_by_lookback JOIN revenue_table_rows USING (fetch_id) GROUP BY ALL
), revenue AS (
    SELECT years_back, cik, fiscal_year AS year, arg_min(value, record_pos) AS reported_revenue
    FROM facts_by_lookback WHERE metric = 'revenue' AND fiscal_period = 'FY' GROUP BY ALL
)
SELECT *, 100 * abs(disclosed_total - reported_revenue) / reported_revenue AS diff_pct,
       IF(100 * abs(disclosed_total - reported_revenue) > 3 * reported_revenue, 'failed', 'passed') AS status,
       'FY' || year || IF(kind = 'segment', ': Segment ', ': Geographic ') || IF(
           status = 'failed', format('sum differs from total revenue by {:.2f}%', diff_pct),
           format('validation passed ({:.2f}% diff)', diff_pct)) AS message
FROM totals JOIN revenue USING (years_back, cik, year) WHERE reported_revenue > 0
