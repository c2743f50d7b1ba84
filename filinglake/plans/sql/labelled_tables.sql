-- The rows of table_kind_classifier, without the model's prediction. Reads html_table_cells, which SQL cannot state.
SELECT fetch_id, table_pos, fetched_at >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AS held_out,
       arg_max(kind, label_id) FILTER (kind IS NOT NULL) AS label
FROM (SELECT DISTINCT fetch_id, table_pos FROM html_table_cells)
JOIN filing_documents USING (fetch_id)
LEFT JOIN table_labels USING (fetch_id, table_pos)
GROUP BY ALL
