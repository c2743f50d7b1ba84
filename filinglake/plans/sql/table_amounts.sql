-- Reads html_table_cells, which SQL cannot state.
WITH cells AS (
    SELECT *, translate(cell_text, '$,()', '') AS cleaned, regexp_extract(cleaned, '[0-9.]+') AS run
    FROM html_table_cells WHERE cell_text != ''
)
SELECT fetch_id, table_pos, row_pos, col_pos, cell_text,
       IF(run != '.' AND run NOT LIKE '%.%.%',
          try_cast(IF(contains(cell_text, '(') OR cleaned LIKE '-%', '-', '') || nullif(run, '') AS DECIMAL(28, 6)),
          NULL) AS amount
FROM cells
