-- The successful downloads of reported figures. The payload is null if unreadable.
SELECT fetch_id, cik, fetched_at,
       row_number() OVER (PARTITION BY cik ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS is_current,
       CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS payload
FROM company_facts WHERE http_status = 200
