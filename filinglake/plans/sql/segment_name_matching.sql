-- uses: revenue_disclosures
WITH RECURSIVE notices AS (
    FROM filing_series QUALIFY row_number() OVER (PARTITION BY cik, accession_folder ORDER BY entry_id DESC) = 1
), items AS (
    SELECT filing_url AS report, d.cik, series_id, filing_date, kind, name, year, value
    FROM revenue_disclosures d LEFT JOIN notices n ON n.cik = d.cik AND accession_folder = split_part(filing_url, '/', 8)
    UNION ALL
    SELECT report_id::VARCHAR, cik, series_id, filing_date, item.kind, item.name, item.year, item.value
    FROM (SELECT *, unnest(lines) AS item FROM archived_reports)
), figures AS MATERIALIZED (
    SELECT report, kind, regexp_replace(lower(name), '[^\p{L}\p{Nd}]', '', 'g') AS name_key, year, cik, series_id,
           filing_date, sum(value)::DECIMAL(38, 6) AS value
    FROM items
    WHERE kind IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL AND name_key != '' AND name_key NOT LIKE 'total%'
    GROUP BY ALL
), numbered AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY cik, series_id, kind) AS breakdown,
           dense_rank() OVER (PARTITION BY cik, series_id, kind ORDER BY filing_date, report) AS report_no
    FROM figures LEFT JOIN name_synonyms USING (name_key)
), successive AS MATERIALIZED (
    SELECT a.breakdown, a.report_no, a.name_key AS old, b.name_key AS new,
           coalesce(a.name_key = b.name_key OR a.meaning = b.meaning, false) AS partners,
           bool_and(a.value = b.value) FILTER (a.year = b.year) AND bool_or(a.value != 0) FILTER (a.year = b.year)
               AS agree,
           arg_max(a.value, a.year) AS old_size, arg_max(b.value, b.year) AS new_size
    FROM numbered a JOIN numbered b ON a.breakdown = b.breakdown AND b.report_no = a.report_no + 1
    GROUP BY ALL
), matches AS (
    FROM successive
    QUALIFY NOT bool_or(partners) OVER (PARTITION BY breakdown, report_no, old)
        AND NOT bool_or(partners) OVER (PARTITION BY breakdown, report_no, new)
        -- The edit distance counts bytes, so each letter is first replaced by a single byte of its own.
        AND coalesce(agree, least(old_size, new_size) > 0 AND old_size <= 2 * new_size AND new_size <= 2 * old_size
            AND levenshtein(
                array_to_string([chr(list_position(split(old || new, ''), c)) FOR c IN split(old, '')], ''),
                array_to_string([chr(list_position(split(old || new, ''), c)) FOR c IN split(new, '')], '')) <= 2)
), renamings AS (
    SELECT breakdown, old, new FROM matches
    QUALIFY count(*) OVER (PARTITION BY breakdown, report_no, old) = 1
        AND count(*) OVER (PARTITION BY breakdown, report_no, new) = 1
), names AS MATERIALIZED (
    SELECT breakdown, name_key, meaning, max(report_no) AS last_report FROM numbered GROUP BY ALL
), links AS MATERIALIZED (
    FROM renamings
    UNION SELECT breakdown, new, old FROM renamings
    UNION SELECT breakdown, a.name_key, b.name_key FROM names a JOIN names b USING (breakdown, meaning)
), reached AS (
    SELECT breakdown, name_key, name_key AS linked FROM names
    UNION
    SELECT r.breakdown, name_key, new FROM reached r JOIN links l ON l.breakdown = r.breakdown AND old = linked
), canonical AS (
    SELECT r.breakdown, r.name_key, first(linked ORDER BY last_report DESC, linked) AS canonical_key
    FROM reached r JOIN names n ON n.breakdown = r.breakdown AND n.name_key = linked
    GROUP BY ALL
)
SELECT report, kind, name_key, year, cik, series_id, filing_date, value, canonical_key
FROM numbered JOIN canonical USING (breakdown, name_key)
