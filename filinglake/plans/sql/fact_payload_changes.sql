-- uses: payload_records
WITH pairs AS (
    SELECT fetch_id, cik, lag(fetch_id) OVER (PARTITION BY cik ORDER BY fetched_at, fetch_id) AS previous_fetch_id
    FROM facts_payloads WHERE payload IS NOT NULL QUALIFY previous_fetch_id IS NOT NULL
), records AS (
    SELECT fetch_id, to_json([taxonomy, tag, unit, accn, starts, ends]) AS identity, arg_max(val, record_pos) AS val
    FROM payload_records WHERE accn IS NOT NULL AND ends IS NOT NULL AND val IS NOT NULL GROUP BY ALL
), earlier AS (
    SELECT p.fetch_id, identity, val AS old_val FROM pairs p JOIN records r ON r.fetch_id = p.previous_fetch_id
), compared AS (
    SELECT fetch_id, val, old_val FROM records FULL JOIN earlier USING (fetch_id, identity)
)
SELECT fetch_id, cik, previous_fetch_id, count(val) FILTER (old_val IS NULL) AS added,
       count(old_val) FILTER (val IS NULL) AS removed, count(*) FILTER (val != old_val) AS changed,
       count(*) FILTER (val = old_val) AS unchanged
FROM pairs LEFT JOIN compared USING (fetch_id) GROUP BY ALL
