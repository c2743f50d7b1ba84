-- uses: revenue_table_years, table_amounts
WITH lines AS (
    SELECT fetch_id, table_pos, row_pos, arg_min(cell_text, col_pos) AS name, max(col_pos) AS last_col
    FROM html_table_cells GROUP BY ALL
), years AS (
    SELECT *, max(col_pos) OVER (PARTITION BY fetch_id, kind) AS last_year_col FROM revenue_table_years
)
SELECT fetch_id, kind, row_pos, year, name, arg_max(amount, col_pos) AS value
FROM years JOIN lines USING (fetch_id, table_pos) JOIN table_amounts USING (fetch_id, table_pos, row_pos, col_pos)
WHERE row_pos > header_row AND last_col >= last_year_col AND length(name) >= 2 AND amount IS NOT NULL
GROUP BY ALL
