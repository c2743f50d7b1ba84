-- uses: annual_report_documents, revenue_table_rows, annual_fact_versions
WITH scales AS (
    SELECT fetch_id, kind, max(CASE WHEN cell_text ILIKE '%in millions%' THEN 1000000
                                    WHEN cell_text ILIKE '%in thousands%' THEN 1000 ELSE 1 END) AS scale
    FROM revenue_table_locations JOIN html_table_cells USING (fetch_id, table_pos) GROUP BY ALL
), totals AS (
    SELECT filing_url, kind, year, cik, scale, sum(value * scale) AS disclosed_total
    FROM annual_report_documents JOIN revenue_table_rows USING (fetch_id) JOIN scales USING (fetch_id, kind)
    WHERE name NOT ILIKE 'total%' GROUP BY ALL
)
SELECT t.*, latest_value AS reported_revenue, 100 * abs(disclosed_total - latest_value) / latest_value AS diff_pct,
       IF(100 * abs(disclosed_total - latest_value) > 3 * latest_value, 'failed', 'passed') AS status
FROM totals t JOIN annual_fact_versions v ON v.cik = t.cik AND fiscal_year = year
WHERE metric = 'revenue' AND latest_value > 0
