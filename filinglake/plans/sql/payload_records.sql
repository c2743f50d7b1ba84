-- Every record in every readable download.
-- uses: payload_units
WITH records AS (
    SELECT * EXCLUDE (records), (generate_subscripts(json_extract(records, '$[*]'), 1) - 1)::INT AS record_pos,
           unnest(json_extract(records, '$[*]')) AS record
    FROM payload_units
)
SELECT * EXCLUDE (record), (record ->> 'val')::DECIMAL(28, 6) AS val, record ->> 'accn' AS accn,
       (record ->> 'fy')::INT AS fy, record ->> 'fp' AS fp, record ->> 'form' AS form, record ->> 'frame' AS frame,
       record ->> 'start' AS starts, record ->> 'end' AS ends, record ->> 'filed' AS filed_on,
       CASE WHEN regexp_full_match(starts, '\d{4}-\d\d?-\d\d?') THEN try_cast(starts AS DATE) END AS start_date,
       CASE WHEN regexp_full_match(ends, '\d{4}-\d\d?-\d\d?') THEN try_cast(ends AS DATE) END AS end_date,
       CASE WHEN regexp_full_match(filed_on, '\d{4}-\d\d?-\d\d?') THEN try_cast(filed_on AS DATE) END AS filed
FROM records
