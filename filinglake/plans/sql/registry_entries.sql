-- Every entry of every readable registry file.
WITH files AS (
    SELECT file_id, snapshot_date, CASE WHEN json_valid(body) THEN json_extract(body, '$.*') END AS entries
    FROM registry_files
), entries AS (
    SELECT file_id, snapshot_date, generate_subscripts(entries, 1) - 1 AS source_pos, unnest(entries) AS entry
    FROM files
)
SELECT file_id, source_pos::INT AS source_pos, snapshot_date, entry ->> 'title' AS company_name,
       entry ->> 'ticker' AS ticker, lpad(cik::VARCHAR, greatest(10, length(cik::VARCHAR))::INT, '0') AS padded_cik
FROM (SELECT *, entry ->> 'cik_str' AS cik FROM entries)
