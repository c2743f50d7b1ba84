-- Reads html_table_cells, document_tables and revenue_table_locations, which SQL cannot state.
SELECT fetch_id, kind, col_pos, table_pos, row_pos AS header_row, cell_text::INT AS year
FROM revenue_table_locations
JOIN document_tables USING (fetch_id, table_pos)
JOIN html_table_cells USING (fetch_id, table_pos)
WHERE row_count >= 2 AND row_pos < 5 AND regexp_full_match(cell_text, '[0-9]{4}')
QUALIFY row_pos = min(row_pos) OVER (PARTITION BY fetch_id, kind)
