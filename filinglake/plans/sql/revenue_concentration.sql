-- uses: revenue_shares
SELECT cik, kind, year, filing_url, count(*) AS line_count, sum(pow(value / total, 2)) AS concentration,
       first(name ORDER BY value DESC, row_pos) AS top_name, max(value / total) AS top_share
FROM revenue_shares GROUP BY ALL
